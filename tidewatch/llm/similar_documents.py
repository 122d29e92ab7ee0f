"""Groups documents whose five-word shingles overlap with a Jaccard similarity of 75 % or more.

An all-pairs similarity join by prefix filtering. Each document's shingles are put in one global
order, rare ones first; two similar documents must share a shingle within their prefixes, the
first quarter of each. So only prefixes are joined, and a candidate pair must also have similar
lengths (length filter), leave room for enough common shingles from the first shared one on
(positional filter) and from the last one shared that early on (suffix filter), and pass an exact
comparison, made once per pair.

Large groups of copies cost no more than their rows. Exact copies are joined to their smallest
id straight away. Of the rest, each document is first compared with the smallest document that
shares its prefix, and the groups so found are marked. Only pairs from different groups remain,
and those are joined in full, so every link that connects two groups is found.

The order of shingles rests on counters of fixed size for all shingles of the corpus
(``COUNTERS``); it decides how much work the join is, never its result.

A text without words (empty or null) has no shingles and is linked with nothing; a text of fewer
than five words is a single shingle. Ids must be unique; extra columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.storage import among, connected, written
from tidewatch.llm.text import mix, shingle_sets

THRESHOLD_PERCENT = 75
#: Counters of shingle frequency, one byte each once they are broadcast.
COUNTERS = 1 << 22
_BLOCK = 1 << 16


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters of the shingles in this partition's texts, in blocks."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, grams in shingle_sets(batch.column(0)):
            np.add.at(counts, (grams & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
    blocks = counts.reshape(-1, _BLOCK)
    for k in np.flatnonzero(blocks.any(axis=1)).tolist():
        yield pa.record_batch([pa.array([k]), pa.array([blocks[k].tobytes()], pa.binary())], names=["block", "counts"])


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the counters by block; holds one array for each block of this partition."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(counts.as_buffer(), np.int64)
            sums[k] = sums[k] + counts if k in sums else counts
    for k, counts in sums.items():
        yield pa.record_batch([pa.array([k]), pa.array([_levels(counts).tobytes()], pa.binary())], names=["block", "counts"])


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale of 256 steps."""
    return np.minimum(255, 6 * np.log2(1.0 + counts)).astype(np.uint8)


def _frequency_levels(texts: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are; fixed size, whatever the corpus."""
    blocks = texts.mapInArrow(_count_blocks, "block bigint, counts binary")
    merged = blocks.repartition("block").mapInArrow(_merge_blocks, "block bigint, counts binary")
    levels = np.zeros((COUNTERS // _BLOCK, _BLOCK), np.uint8)
    for row in merged.toLocalIterator():
        levels[row.block] = np.frombuffer(row.counts, np.uint8)
    return levels.reshape(-1)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n_shingles", "digest_a", "digest_b")]))
def _digest(texts: pa.Array) -> pa.Array:
    """Size of a text's shingle set and a 128-bit digest of it."""
    out = np.zeros((3, len(texts)), np.int64)
    for k, grams in shingle_sets(texts):
        out[:, k] = len(grams), grams.sum(dtype=np.uint64).astype(np.int64), mix(grams).sum(dtype=np.uint64).astype(np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_shingles", "digest_a", "digest_b"])


def _prefix(levels: np.ndarray, text: Column, percent: int) -> Column:
    """A text's rarest shingles: as many as leave too few for a similar text without them."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def rare(texts: pa.Array) -> pa.Array:
        out = []
        for _, grams in shingle_sets(texts):
            level = levels[(grams & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.int64)
            order = np.sort((level << 55) | (grams >> np.uint64(9)).astype(np.int64))
            n = len(order)
            out.append(order[: n - -(-n * percent // 100) + 1] if n else order)
        ends = np.cumsum([0, *map(len, out)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out) if out else np.zeros(0, np.int64)))

    return rare(text)


@F.arrow_udf(T.StructType([T.StructField("shared", T.LongType()), T.StructField("total", T.LongType())]))
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sizes of the intersection and union of two texts' shingle sets."""
    shared, total = [], []
    for (_, a), (_, b) in zip(shingle_sets(left), shingle_sets(right)):
        both = len(np.intersect1d(a, b, assume_unique=True))
        shared.append(both)
        total.append(len(a) + len(b) - both)
    return pa.StructArray.from_arrays([pa.array(shared, pa.int64()), pa.array(total, pa.int64())], ["shared", "total"])


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose texts are similar, each compared once."""
    pairs = written(pairs.select("a", "b"), "pairs")
    own = among(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    left = own.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = own.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", _overlap("text_a", "text_b").alias("o"))
    return written(compared.where(100 * F.col("o.shared") >= percent * F.col("o.total")).select("a", "b"), "links")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """For every document its key, ``n_shingles`` and ``component_id``, its group's smallest key."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    levels = _frequency_levels(texts.select("text"))
    sizes = written(texts.select("id", _digest("text").alias("d")).select("id", "d.*"), "sizes")
    copies = (
        sizes.where("n_shingles > 0")
        .join(sizes.where("n_shingles > 0").groupBy("n_shingles", "digest_a", "digest_b").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1"), ["n_shingles", "digest_a", "digest_b"])
        .where("id > head").select("id", "head")
    )
    copies = written(copies, "copies")

    # Prefix shingles that two documents or more share, with the smallest such document.
    prefixes = texts.select("id", F.posexplode(_prefix(levels, F.col("text"), percent)).alias("place", "gram"))
    shared = prefixes.groupBy("gram").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = written(prefixes.join(shared, "gram").join(copies, "id", "left_anti"), "prefixes")

    # Each document against the document that is first for most of its prefix.
    nearest = rows.where("id > first").groupBy("id", "first").count()
    nearest = nearest.groupBy("id").agg(F.max_by("first", "count").alias("a")).select("a", F.col("id").alias("b"))
    found = _links(nearest, texts, percent)
    groups = connected(found)

    # What may still connect two of those groups.
    group = F.coalesce("component", "id").alias("group")
    rows = rows.join(groups, "id", "left").join(sizes.select("id", "n_shingles"), "id").select("gram", "id", "place", "n_shingles", group)
    mixed = rows.groupBy("gram").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("gram")
    rows = written(rows.join(mixed, "gram"), "prefixes")
    a, b = (rows.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "place", "n_shingles", "group")]) for side in "ab")
    # The smaller text, a, needs a shorter prefix, as its partner has at least as many shingles.
    a = a.where((100 + percent) * (F.col("n_shingles_a") - F.col("place_a")) >= 2 * percent * F.col("n_shingles_a"))
    near = (
        (F.struct("n_shingles_a", "id_a") < F.struct("n_shingles_b", "id_b")) & (F.col("group_a") != F.col("group_b"))
        & (100 * F.col("n_shingles_a") >= percent * F.col("n_shingles_b"))
    )
    # From the first shared shingle on, both texts must have room for all that similar ones share.
    needed = percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    room = F.least(F.col("n_shingles_a") - F.col("place_a"), F.col("n_shingles_b") - F.col("place_b"))
    across = (
        a.join(b, "gram").where(near & ((100 + percent) * room >= needed))
        .groupBy("id_a", "id_b", "n_shingles_a", "n_shingles_b").agg(F.count("*").alias("n"), F.min(room).alias("room"))
        .where((100 + percent) * (F.col("n") - 1 + F.col("room")) >= needed).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )
    links = found.union(_links(across, texts, percent)).union(copies.select("head", "id"))
    groups = connected(links)
    return sizes.join(groups, "id", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest key."""
    groups = similar_groups(docs, key, text, percent)
    dropped = groups.where(F.col("component_id") != F.col(key)).select(key)
    return docs.join(dropped, key, "left_anti").select(*docs.columns)


def similar_documents(spark, tables: str) -> DataFrame:
    """Near-copy groups of the documents of a tables folder."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
