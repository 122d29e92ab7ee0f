"""Intermediate tables in the cluster's shared folder, and connected groups of linked rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps then start from the files: a lost executor costs only its running tasks. The
    shuffle files of the job are of no more use then, so Spark removes them at its end.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_CLEANUP, before)


#: Words of 64 bits in the filter that ``among`` broadcasts: 4 MB, whatever the data.
_FILTER_WORDS = 1 << 18


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` may be in ``ids``; a join on ``id`` must still decide.

    A bit filter of fixed size keeps wide rows without a partner out of the shuffle of that join.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(_FILTER_WORDS * 64))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {_FILTER_WORDS * 64}) % 64 as int))")
    words = ids.select((spot / 64).cast("long").alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = rows.withColumn("word", (spot / 64).cast("long")).join(F.broadcast(words), "word")
    return marked.where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def connected(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has id columns ``a`` and ``b``; the result has ``id`` and ``component``, without
    ids that have no link. Each turn points every id's larger neighbours, then its smaller ones,
    to the smallest id nearby; both keep groups connected, and the turns end when every id
    points straight to the smallest one of its group. Nothing but two sums reaches the driver.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    pairs, before = written(pairs.distinct(), "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        pairs = written(small.distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def in_blocks(rows: DataFrame, size: str, limit: int, use: Callable[[list], DataFrame]) -> DataFrame:
    """Apply ``use`` to the rows of a small table, held on the driver in blocks of limited size.

    ``size`` is an expression for a row's bytes. A table within the limit makes one block; a
    larger one is split by hash, so that what is broadcast never exceeds the limit by much.
    """
    total = rows.agg(F.sum(F.expr(size))).first()[0] or 0
    blocks = 1 + int(total) // limit
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks))
    return union_all([use(rows.where(part == k).collect() if blocks > 1 else rows.collect()) for k in range(blocks)])
