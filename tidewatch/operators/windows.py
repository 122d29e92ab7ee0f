"""Tumbling windows and early-firing window counts over epoch-millisecond event times."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import window_start


def tumbling(
    df: DataFrame, keys: Sequence[str], time: str, size_ms: int, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[s, s + size)``; adds ``window_end``.

    A hash aggregate with a map-side partial step, so a hot key ships one partial row per map
    task and window instead of its rows.
    """
    start = window_start(F.col(time), size_ms)
    return (
        df.groupBy(*keys, start.alias("_window_start"))
        .agg(*aggs)
        .withColumn("window_end", F.col("_window_start") + F.lit(size_ms))
        .drop("_window_start")
    )


def early_counts(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size_ms: int,
    interval_ms: int,
    lag_ms: int,
) -> DataFrame:
    """Cumulative counts of each window as seen at every evaluation tick, then the final count.

    For a window ``[s, s + size)`` and every multiple ``e`` of ``interval_ms`` with
    ``e <= s + size``, ``cnt`` is the number of the window's rows with ``time < e + lag_ms``;
    rows with ``cnt >= 1`` are emitted as ``(keys..., window_end, eval_time, cnt)``. With the
    lag equal to a watermark delay this is the early-firing trigger that reports the count once
    per watermark tick; the tick at ``window_end`` holds the full count.

    Plan: each row is counted once at the first tick that sees it (partial aggregate), a
    running sum per window adds the ticks up, and ``sequence`` fills the ticks in between. A
    window has at most ``(size + lag) / interval`` ticks, so every step is bounded per group.
    """
    if size_ms % interval_ms:
        raise ValueError("the interval must divide the window size")
    t = F.col(time)
    start = window_start(t, size_ms)
    first_tick = (F.floor((t - F.lit(lag_ms)) / F.lit(interval_ms)) + 1).cast("long") * F.lit(
        interval_ms
    )
    per_tick = df.groupBy(
        *keys,
        (start + F.lit(size_ms)).alias("window_end"),
        first_tick.alias("_tick"),
    ).agg(F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy(*keys, "window_end").orderBy("_tick")
    stepped = per_tick.select(
        *keys,
        "window_end",
        "_tick",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
        F.coalesce(
            F.lead("_tick").over(w), F.col("window_end") + F.lit(interval_ms)
        ).alias("_next_tick"),
    )
    return stepped.select(
        *keys,
        "window_end",
        F.explode(
            F.sequence(F.col("_tick"), F.col("_next_tick") - F.lit(interval_ms), F.lit(interval_ms))
        ).alias("eval_time"),
        "cnt",
    )
