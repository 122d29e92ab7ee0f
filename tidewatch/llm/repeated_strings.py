"""Removes every byte inside a string of 400 bytes that also starts somewhere else.

Texts are compared as UTF-8 bytes, within and across documents; strings never cross documents.
The result is exact (up to collisions of 64-bit hashes), and no string is compared with another:

* Anchors are places picked by content alone, one in about 130 bytes, such that two equal strings
  have an anchor at the same place. Each anchor answers for the 256 strings that start at most
  255 bytes before it.
* For a range of neighbouring starts, the bytes that all of its strings share and the bytes that
  they span together are hashed and counted over the corpus. If the span recurs, so does every
  string of the range; if the shared part does not, none does. Only ranges in between, at the ends
  of repeated passages, are cut into smaller ones, down to single strings.

Counting is partial before each shuffle, so a passage in a third of all documents costs each task
one row. A null or empty text, or one under 400 bytes, has nothing to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.storage import among, written
from tidewatch.llm.text import TextSlice, mix, text_slices

LENGTH = 400
#: Starts that an anchor answers for, and the width of the ranges that these are cut into.
_REACH, _WIDTHS = 256, (32, 4, 1)
#: Bytes whose hash decides whether a place becomes an anchor: one 64-bit word.
_GRAM = 8
_SPREAD, _PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFFFFFFF)
#: Surroundings of anchors that are cut into ranges together, about 2 MB.
_ITEMS = 3000


def _anchor_places(data: np.ndarray) -> np.ndarray:
    """Places of the n-gram of smallest hash, leftmost first, in every run of ``_REACH`` places."""
    grams = sliding_window_view(data, _GRAM).view("<u8")[:, 0] * _SPREAD
    lowest = ((grams ^ (grams >> np.uint64(32))) * _SPREAD & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < _REACH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    places = (lowest & _PLACE).astype(np.int64)
    return places[np.append(True, places[1:] != places[:-1])]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor's document and place, with hashes of what its strings share and span."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            rows = [np.zeros((4, 0), np.int64)]
            for k in np.flatnonzero(np.diff(part.offsets) >= LENGTH):
                begin, end = part.offsets[k], part.offsets[k + 1]
                places = begin + _anchor_places(part.data[begin : end - LENGTH + _REACH + _GRAM - 1])
                rows.append(np.stack([np.full(len(places), ids[part.first + k]), places, np.full(len(places), begin), np.full(len(places), end)]))
            own, places, begin, end = np.concatenate(rows, axis=1)
            left = np.maximum(places - _REACH + 1, begin)
            span = mix(part.hashes(left, np.minimum(places + LENGTH, end)) + (places - left).astype(np.uint64))
            columns = [own, places - begin, part.hashes(places, places + LENGTH - _REACH + 1).astype(np.int64), span.astype(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["id", "place", "shared", "span"])


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("span", T.LongType()), T.StructField("left", T.IntegerType()), T.StructField("bytes", T.BinaryType())])))
def _surroundings(texts: pa.Array, anchors: pa.Array) -> pa.Array:
    """The bytes that the strings of each anchor span."""
    out = []
    for text, own in zip(texts, anchors.to_pylist()):
        data = text.as_py().encode()
        out.append([{"span": a["span"], "left": min(a["place"], _REACH - 1), "bytes": data[max(0, a["place"] - _REACH + 1) : a["place"] + LENGTH]} for a in own])
    return pa.array(out, pa.list_(pa.struct([("span", pa.int64()), ("left", pa.int32()), ("bytes", pa.binary())])))


def _cut(width: int, every: int):
    """A column function: the ranges of ``width`` starts inside given ranges of ``every`` starts."""
    fields = [T.StructField("first", T.IntegerType()), T.StructField("part_shared", T.LongType()), T.StructField("part_span", T.LongType())]

    @F.arrow_udf(T.ArrayType(T.StructType(fields)))
    def cut(data: pa.Array, left: pa.Array, given: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(data), _ITEMS):
            items, ranges = data.slice(at, _ITEMS), given.slice(at, _ITEMS)
            sizes = pc.binary_length(items).to_numpy(zero_copy_only=False)
            edges = np.append(0, np.cumsum(sizes, dtype=np.int64))
            part = TextSlice(0, np.frombuffer(b"".join(items.to_pylist()), np.uint8), edges)
            # Every range to be cut, with the item that it belongs to, makes ``every / width`` smaller ones.
            item = np.repeat(np.arange(len(items)), pc.list_value_length(ranges).to_numpy(zero_copy_only=False))
            first = (ranges.flatten().to_numpy()[:, None] + np.arange(0, every, width)).reshape(-1).astype(np.int64)
            item = np.repeat(item, every // width)
            low = first - (_REACH - 1) + left.slice(at, _ITEMS).to_numpy()[item]
            valid = (low + width > 0) & (low + LENGTH <= sizes[item])
            item, first, low = item[valid], first[valid], low[valid]
            begin, high = edges[item], low + width - 1
            a, b = np.maximum(low, 0), np.minimum(high + LENGTH, sizes[item])
            span = mix(part.hashes(begin + a, begin + b) + (a - low).astype(np.uint64))
            shared = part.hashes(begin + high, begin + low + LENGTH)
            ends = np.append(0, np.cumsum(np.bincount(item, minlength=len(items))))
            columns = [first.astype(np.int32), shared.astype(np.int64), span.astype(np.int64)]
            found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], [f.name for f in fields])))
        return pa.concat_arrays(found)

    return cut


def _repeated_starts(texts: DataFrame) -> DataFrame:
    """Ranges of starts of repeated strings: ``id``, and a list of ``start`` and ``width``."""
    anchors = written(texts.mapInArrow(_anchors, "id bigint, place bigint, shared bigint, span bigint"), "anchors")
    spans = written(anchors.groupBy("shared", "span").agg(F.count("*").alias("n")), "spans")
    found = [spans.where("n > 1").select("span", F.lit(0).alias("first"), F.lit(_REACH).alias("width"))]

    # One anchor for each span that shares its middle with another.
    mixed = spans.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared")
    chosen = anchors.join(mixed, "shared").groupBy("span").agg(F.min(F.struct("id", "place")).alias("at"))
    chosen = written(chosen.select("at.id", F.struct("at.place", "span").alias("anchor")), "anchors")
    own = among(texts, chosen.select("id")).join(chosen.groupBy("id").agg(F.collect_list("anchor").alias("anchors")), "id")
    around = written(own.select(F.explode(_surroundings("text", "anchors")).alias("s")).select("s.*"), "surroundings")

    ranges, every = around.withColumn("ranges", F.array(F.lit(0))), _REACH
    for width in _WIDTHS:
        parts = ranges.select("span", F.explode(_cut(width, every)("bytes", "left", "ranges")).alias("p")).select("span", "p.*")
        parts = written(parts, "ranges")
        alike = parts.groupBy("first", "part_shared", "part_span").agg(F.min("span").alias("span"), F.count("*").alias("n"))
        if width > 1:
            # What recurs as a whole is settled. One of each kind goes on, to be found by the others.
            unsettled = alike.groupBy("first", "part_shared").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
            unsettled = unsettled.where("kinds > 1 and least = 1").select("first", "part_shared")
            left = alike.join(unsettled, ["first", "part_shared"], "left_semi").groupBy("span").agg(F.collect_list("first").alias("ranges"))
            ranges, every = around.join(left, "span"), width
        again = alike.where("n > 1").select("first", "part_span")
        hits = parts.select("span", "first", "part_span").join(again, ["first", "part_span"], "left_semi")
        found.append(written(hits.select("span", "first", F.lit(width).alias("width")), "repeated-ranges"))
    hits = reduce(DataFrame.union, found).groupBy("span").agg(F.collect_list(F.struct("first", "width")).alias("hits"))
    starts = F.transform("hits", lambda hit: F.struct((F.col("place") - (_REACH - 1) + hit["first"]).alias("start"), hit["width"].alias("width")))
    return anchors.join(hits, "span").select("id", starts.alias("ranges"))


def _covered(size: int, ranges: pa.Array | None) -> np.ndarray:
    """Which bytes of a text lie inside a repeated string."""
    edges = np.zeros(size + 1, np.int64)
    if ranges is not None:
        start, width = (ranges.field(name).to_numpy() for name in ("start", "width"))
        low, high = np.maximum(start, 0), np.minimum(start + width - 1, size - LENGTH)
        np.add.at(edges, low[low <= high], 1)
        np.add.at(edges, high[low <= high] + LENGTH, -1)
    return np.cumsum(edges[:-1]) > 0


@F.arrow_udf(T.StructType([T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]))
def _remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, ranges):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        gone = _covered(len(data), own.values)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its key, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Removal may cut a character in two, so what is kept is binary.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    ranges = written(_repeated_starts(texts), "repeated-starts").groupBy("id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    joined = texts.join(ranges, "id", "left").select(F.col("id").alias(key), _remove("text", "ranges").alias("r"))
    return joined.select(key, "r.*")


def deduplicated_strings(spark, tables: str) -> DataFrame:
    """What is left of every document of a tables folder, as sizes and a digest."""
    left = without_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
