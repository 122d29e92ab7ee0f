"""Finds benchmark items inside documents, however long the documents are.

Items and documents are compared as sets of five-word shingles (A-Z lowered). An item counts as
leaked if a document holds at least 75 % of its shingles. The search is by MinHash sketches of
the items, partitioned by item size: of an item with n shingles, at most a quarter may be
missing, so at least one of its ``n // 4 + 1`` smallest hashes occurs in every document that
contains it. Documents are probed with those few hashes, and every hit is verified against all
shingles of the item, so the sketch costs no recall and no precision.

An item of fewer than five words is one shingle of its own length, and leaked if its words stand
anywhere in a document, side by side. An item of one word is thus in every text with that word.

The benchmark is held in memory in blocks of at most ``block_bytes`` of text; a larger benchmark
takes more passes over the documents. A null or empty text has no shingles and matches nothing,
as do items without words. Repeated items are reported each; repeated documents alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.storage import in_blocks
from tidewatch.llm.text import shingle_sets

BLOCK_BYTES = 16 << 20
THRESHOLD_PERCENT = 75
_SHINGLE = 5
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sketch_size(n: int, percent: int = THRESHOLD_PERCENT) -> int:
    """Smallest number of an item's shingles of which a document that contains it has one."""
    needed = -(-n * percent // 100)
    return n - needed + 1


def _finder(items: list[tuple[int, str | None]], percent: int) -> Callable[[Column], Column]:
    """A column function: the ids of the items that a text contains."""
    found = dict(shingle_sets(pa.array([text for _, text in items], pa.string())))
    held = [(items[k][0], grams) for k, grams in found.items() if len(grams)]
    if not held:
        return lambda text: F.array().cast("array<bigint>")
    sizes = np.array([len(grams) for _, grams in held])
    # Inverted lists of all shingles, and of the sketches, both sorted by hash.
    grams = np.concatenate([g for _, g in held])
    owners = np.repeat(np.arange(len(held)), sizes)
    probes = np.unique(np.concatenate([g[: sketch_size(len(g), percent)] for _, g in held]))
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    ids = np.array([i for i, _ in held], np.int64)
    # Items shorter than a shingle: number of words -> hash -> items.
    short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    for owner, k in enumerate(k for k, own in found.items() if len(own)):
        n_words = len(_WORD.findall(items[k][1]))
        if n_words < _SHINGLE:
            short[n_words][int(held[owner][1][0])].append(owner)
    short = {n_words: dict(owned) for n_words, owned in short.items()}

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def contained(texts: pa.Array) -> pa.Array:
        out: list[set[int]] = [set() for _ in range(len(texts))]
        for row, own in shingle_sets(texts):
            if not len(own):
                continue
            at = np.searchsorted(probes, own)
            at[at == len(probes)] = 0
            if not (probes[at] == own).any():
                continue
            left, right = np.searchsorted(grams, own, "left"), np.searchsorted(grams, own, "right")
            hits = np.concatenate([owners[a:b] for a, b in zip(left, right) if b > a])
            shared = np.bincount(hits, minlength=len(sizes))
            out[row].update(np.flatnonzero(100 * shared >= percent * sizes).tolist())
        for n_words, owned in short.items():
            wanted = np.array(list(owned), np.uint64)
            for row, own in shingle_sets(texts, n_words):
                for gram in np.intersect1d(own, wanted).tolist():
                    out[row].update(owned[gram])
        return pa.array([sorted(ids[list(owners)].tolist()) if owners else [] for owners in out], pa.list_(pa.int64()))

    return contained


def leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
          item_key: str = "item_id", item_text: str = "text",
          percent: int = THRESHOLD_PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that contain benchmark items: the document's key and ``items``, their sorted ids."""

    def search(block: list) -> DataFrame:
        contained = _finder([tuple(row) for row in block], percent)
        return docs.select(F.col(key), contained(F.col(text)).alias("items")).where(F.size("items") > 0)

    found = in_blocks(items.select(item_key, item_text), f"octet_length({item_text})", block_bytes, search)
    return found.groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("items"))).alias("items"))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", percent: int = THRESHOLD_PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged."""
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + int(total) // block_bytes
    part = F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks))
    for k in range(blocks):
        block = items.where(part == k).select(item_key, item_text).collect()
        docs = docs.where(F.size(_finder([tuple(row) for row in block], percent)(F.col(text))) == 0)
    return docs


def leaked_documents(spark, tables: str) -> DataFrame:
    """Every document of a tables folder that holds a benchmark item."""
    return leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
