"""Running (cumulative) aggregates along an order, per key, computed as a two-level scan.

A plain ``Window.partitionBy(key).orderBy(time)`` puts every row of a key into one task, so a
hot key - a sensor or a session holding a large share of all rows - becomes one huge sort and
one straggler task. Without a key it runs the whole table in a single task.

Here the order is cut into *buckets* (a coarse, non-decreasing function of the order, such as
``timestamp // width`` or ``seq // width``):

1. each ``(key, bucket)`` partition is scanned on its own with a window function, which
   bounds a task by the rows of one bucket of one key;
2. the same window pass also gives each ``(key, bucket)`` its total (a whole-partition frame),
   and a summary of one row per ``(key, bucket)`` is read off the already partitioned and
   sorted window output, so the input is neither re-read nor shuffled again;
3. the summary is scanned per key along the buckets, giving each bucket the total of all
   earlier buckets (its *carry*). The summary has one row per bucket, so its size follows the
   span of the order divided by the bucket width, not the number of rows;
4. the carry is joined back on ``(key, bucket)``: the detail side is already partitioned that
   way by step 1, and a small carry side is broadcast by adaptive execution at runtime.

Only associative aggregates qualify: max, min and sum (and max/min of structs, which gives
arg-max / latest-value semantics).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import materialize

How = Literal["max", "min", "sum"]
Frame = Literal["inclusive", "exclusive", "key"]

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}

BUCKET = "_run_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate to compute.

    ``frame``: ``inclusive`` covers the earlier rows and the row itself, ``exclusive`` only the
    earlier rows, ``key`` every row of the key (for example the key's first value).
    """

    name: str
    value: Column
    how: How = "max"
    frame: Frame = "inclusive"


def _combine(how: How, carry: Column, local: Column) -> Column:
    if how == "max":
        return F.greatest(carry, local)
    if how == "min":
        return F.least(carry, local)
    return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    )


SPLIT = "_run_split"
# Sampled rows that stand for one bucket's worth of rows.
_SAMPLES = 64


def with_even_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    width: int,
    target_rows: int,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``_run_split``: buckets along ``order`` that hold about ``target_rows`` rows of a key at most.

    A bucket spans ``width`` of the first order column. Where one of a key is crowded, it is cut at
    evenly spaced rows of a sample, compared by the whole order: buckets follow the rows that are
    really there, and rows of equal time are told apart by the columns after it. The sample is taken
    by hash, about ``_SAMPLES`` rows for each bucket's worth, so that a lost task draws the same one.

    The cuts are found at once, in a pass over ``keys`` and ``order`` alone. They are written down, so
    Spark knows their size when it chooses the join, and without crowded buckets there is none.
    ``stats_from`` may name a cheaper table to sample, such as the raw scan before de-duplication.
    """
    base = F.floor(F.col(order[0]) / F.lit(width)).cast("long")
    one_in = max(1, target_rows // _SAMPLES)
    per_bucket = target_rows // one_in
    rows = df if stats_from is None else stats_from
    sampled = rows.where(F.pmod(F.xxhash64(*order), F.lit(one_in)) == 0)
    places = sampled.groupBy(*keys, base.alias("_run_base")).agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_run_places"))
    cuts = F.filter("_run_places", lambda _, i: (i > 0) & (i % per_bucket == 0))
    crowded = materialize(places.where(F.size("_run_places") > per_bucket).select(*keys, "_run_base", cuts.alias("_run_cuts")), "crowded-buckets")
    if crowded.isEmpty():
        return df.withColumn(SPLIT, base)
    here = F.struct(*order)
    passed = F.when(F.col("_run_cuts").isNotNull(), F.size(F.filter("_run_cuts", lambda cut: cut <= here))).otherwise(0)
    joined = df.withColumn("_run_base", base).join(crowded, [*keys, "_run_base"], "left")
    return joined.select(*df.columns, F.struct("_run_base", passed.alias("part")).alias(SPLIT))


def _window(keys: Sequence[str], *order: Column | str):
    return (Window.partitionBy(*keys) if keys else Window).orderBy(*order)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    specs: Sequence[Running],
    summary_fanout: int = 1024,
    _level: int = 0,
) -> DataFrame:
    """Add one column per spec holding its running aggregate along ``order`` within ``keys``.

    ``bucket`` must be non-decreasing along ``order`` within a key, and neither keys nor bucket
    may be NULL (such rows are dropped). ``order`` should be unique within a key so that the
    result does not depend on the physical layout.

    Without keys the bucket summary has no key to spread it either, so its carry is computed
    by the same scan one level up, over groups of ``summary_fanout`` buckets: no task ever holds
    more than one group of one level.
    """
    keys = list(keys)
    part = [*keys, BUCKET]
    detail = df.withColumn(BUCKET, bucket)

    ordered = Window.partitionBy(*part).orderBy(*order)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    window_cols = []
    for s in specs:
        window_cols.append(_AGG[s.how](s.value).over(whole).alias(f"_run_total_{s.name}"))
        if s.frame == "key":
            continue
        end = Window.currentRow if s.frame == "inclusive" else -1
        w = ordered.rowsBetween(Window.unboundedPreceding, end)
        window_cols.append(_AGG[s.how](s.value).over(w).alias(f"_run_local_{s.name}"))
    detail = detail.select("*", *window_cols)

    # One row per (key, bucket): every row of a bucket carries the same total.
    pick = {"max": F.max, "min": F.min, "sum": F.max}
    totals = detail.groupBy(*part).agg(
        *[pick[s.how](f"_run_total_{s.name}").alias(f"_run_total_{s.name}") for s in specs]
    )
    if not keys and _level == 0:
        carry = _keyless_carry(totals, specs, summary_fanout)
    else:
        carry_cols = []
        for s in specs:
            total = F.col(f"_run_total_{s.name}")
            if s.frame == "key":
                w = Window.partitionBy(*keys) if keys else Window.partitionBy()
            else:
                w = _window(keys, BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            carry_cols.append(_AGG[s.how](total).over(w).alias(f"_run_carry_{s.name}"))
        carry = totals.select(*part, *carry_cols)

    out = detail.join(carry, on=part, how="inner")
    results = []
    for s in specs:
        c = F.col(f"_run_carry_{s.name}")
        if s.frame == "key":
            results.append(c.alias(s.name))
        else:
            results.append(_combine(s.how, c, F.col(f"_run_local_{s.name}")).alias(s.name))
    return out.select(*df.columns, *results)


def _keyless_carry(totals: DataFrame, specs: Sequence[Running], fanout: int) -> DataFrame:
    """Carry of each bucket of a key-less scan: the running aggregate of the bucket totals,
    excluding the bucket itself, computed as a bucketed scan over groups of buckets."""
    level = totals.withColumnRenamed(BUCKET, "_run_b")
    up_specs = []
    for s in specs:
        frame = "key" if s.frame == "key" else "exclusive"
        up_specs.append(Running(f"_run_carry_{s.name}", F.col(f"_run_total_{s.name}"), s.how, frame))
    scanned = running_aggregate(
        level, [], F.floor(F.col("_run_b") / F.lit(fanout)).cast("long"), ["_run_b"], up_specs, fanout, _level=1
    )
    return scanned.select(F.col("_run_b").alias(BUCKET), *[F.col(f"_run_carry_{s.name}") for s in specs])
