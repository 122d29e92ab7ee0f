"""Batch jobs over the sensor telemetry: readings, the smoke-level control feed, gate switches
and integer triples.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame; ``tidewatch.jobs``
runs them as standalone entry points that write the result (and any reject table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import bucket_of, fire_message, split_tokens, to_celsius
from tidewatch.operators.intervals import merge_intervals, next_in_order, range_lookup
from tidewatch.operators.running import SPLIT, Running, running_aggregate, with_even_buckets
from tidewatch.operators.windows import early_counts, tumbling
from tidewatch.session import configure
from tidewatch.sources import tables as T

# Defaults of the jobs.
THRESHOLD_F = 25.0  # warm readings: temperature >= 25 F
ALERT_F = 100.0  # fire alerts: temperature > 100 F
AVG_WINDOW_MS = 1_000  # tumbling average window
COUNT_WINDOW_MS = 30_000  # tumbling count window
TICK_MS = 1_000  # early-firing evaluation interval
WATERMARK_MS = 5_000  # bounded disorder of the reading feed

# Bucket widths of the two-level scans: a bucket bounds the rows one task scans for one key.
TIME_BUCKET_MS = 60_000
SEQ_BUCKET = 1_000_000
# Dense keys get narrower time buckets so that a bucket holds about this many rows.
BUCKET_TARGET_ROWS = 1_000_000


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return T.read_table(spark, tables_dir, "readings")


# ---- ingest ---------------------------------------------------------------------------------

def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean typed readings: usable rows (time and temperature present), one per ``seq``,
    with the event-time column. Ids and temperatures are kept exactly as stored."""
    raw = _readings(spark, tables_dir)
    return T.with_event_time(T.once_per_seq_unchanged(raw.where(T.usable_reading()))).select(
        "seq", "id", "timestamp", "temperature", "event_time"
    )


def quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that cannot be used (no time or no temperature), unchanged, once per ``seq``."""
    raw = _readings(spark, tables_dir)
    return T.once_per_seq_unchanged(raw.where(~T.usable_reading()))


def scan_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed smoke-level rows (time present, level exactly LOW or HIGH), once per seq."""
    configure(spark)
    raw = T.read_table(spark, tables_dir, "smoke_levels")
    return T.with_event_time(T.counted_control(raw)).select("seq", "timestamp", "level", "event_time")


def rejected_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed smoke-level rows, unchanged, once per ``seq``."""
    configure(spark)
    raw = T.read_table(spark, tables_dir, "smoke_levels")
    return T.once_per_seq(raw.where(~F.coalesce(T.valid_control(), F.lit(False))))


def scan_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switches that can open a gate, once per ``seq``, with their exclusive deadline."""
    configure(spark)
    raw = T.read_table(spark, tables_dir, "switches")
    return T.counted_switches(raw).select("seq", "id", "timestamp", "duration_ms", "deadline")


def rejected_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switches with no time, no duration or a non-positive duration, once per ``seq``."""
    configure(spark)
    raw = T.read_table(spark, tables_dir, "switches")
    return T.once_per_seq(raw.where(~F.coalesce(T.valid_switch(), F.lit(False))))


# ---- stateless transforms over every stored row ---------------------------------------------

def filter_threshold(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD_F) -> DataFrame:
    """Rows with temperature >= threshold (inclusive, raw Fahrenheit); NULL and NaN fail.
    Replayed copies are kept: this is a row-wise filter over the feed as stored."""
    raw = _readings(spark, tables_dir)
    t = F.col("temperature")
    return raw.where((t >= F.lit(threshold)) & ~F.isnan(t)).select("id", "timestamp", "temperature", "seq")


def project_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id of every stored row, duplicates kept, exactly as stored."""
    return _readings(spark, tables_dir).select("id")


def celsius_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its temperature converted to Celsius in double precision."""
    raw = _readings(spark, tables_dir)
    return raw.select("id", "timestamp", to_celsius("temperature").alias("temperature"), "seq")


def split_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of each reading's id (one reading per seq), with their position."""
    raw = _readings(spark, tables_dir).select("seq", "id")
    return T.once_per_seq(raw).select("seq", F.posexplode(split_tokens("id")).alias("pos", "token"))


# ---- windowed and running analytics ---------------------------------------------------------

def avg_celsius(spark: SparkSession, tables_dir: str, window_ms: int = AVG_WINDOW_MS) -> DataFrame:
    """Mean Celsius temperature per sensor and epoch-aligned window, stamped with the window
    end (epoch ms). Readings are de-duplicated by seq, then averaged with a partial aggregate."""
    counted = T.counted_readings(_readings(spark, tables_dir))
    out = tumbling(
        counted, ["id"], "timestamp", window_ms, [F.avg(to_celsius("temperature")).alias("temperature")]
    )
    return out.select("id", F.col("window_end").alias("timestamp"), "temperature")


def warm_sensor_tokens(
    spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD_F
) -> DataFrame:
    """Tokens of the ids of warm readings (temperature >= threshold, NaN fails), one row per
    token per reading."""
    counted = T.counted_readings(_readings(spark, tables_dir))
    t = F.col("temperature")
    warm = counted.where((t >= F.lit(threshold)) & ~F.isnan(t))
    return warm.select(F.explode(split_tokens("id")).alias("token"))


def sensor_record_highs(
    spark: SparkSession,
    tables_dir: str,
    bucket_ms: int = TIME_BUCKET_MS,
    target_rows: int = BUCKET_TARGET_ROWS,
) -> DataFrame:
    """After each reading, the hottest reading of its sensor so far in (timestamp, seq) order.

    A running arg-max: the maximum of ``(not NaN, temperature, timestamp, seq)`` so that NaN
    ranks lowest and the later reading wins a tie. Computed as a bucketed two-level scan, so a
    sensor holding a large share of the feed is spread over many tasks; crowded
    buckets are cut so that each stays near ``target_rows`` rows.
    """
    usable = _readings(spark, tables_dir).where(T.usable_reading())
    counted = T.once_per_seq(usable).select("id", "timestamp", "temperature", "seq")
    t = F.col("temperature")
    nan = F.isnan(t)
    rank = F.struct(
        F.when(nan, 0).otherwise(1).alias("ok"),
        F.when(nan, F.lit(0.0)).otherwise(t).alias("t"),
        F.col("timestamp").alias("ts"),
        F.col("seq").alias("seq"),
        t.alias("temperature"),
    )
    sized = with_even_buckets(counted, ["id"], ["timestamp", "seq"], bucket_ms, target_rows, stats_from=usable)
    out = running_aggregate(
        sized, ["id"], F.col(SPLIT), ["timestamp", "seq"], [Running("best", rank, "max", "inclusive")]
    )
    return out.select("id", F.col("best.ts").alias("timestamp"), F.col("best.temperature").alias("temperature"))


def keyed_running_totals(
    spark: SparkSession, tables_dir: str, seq_bucket: int = SEQ_BUCKET
) -> DataFrame:
    """Per key f0 in seq (arrival) order: the 64-bit running sum of f1 after each row, and the
    f2 of the key's first row. NULL f1 adds nothing; the total is NULL until a non-NULL f1."""
    configure(spark)
    triples = T.once_per_seq(T.read_table(spark, tables_dir, "triples"))
    out = running_aggregate(
        triples,
        ["f0"],
        bucket_of("seq", seq_bucket),
        ["seq"],
        [
            Running("total", F.col("f1").cast("long"), "sum", "inclusive"),
            Running("first", F.struct(F.col("seq").alias("seq"), F.col("f2").alias("f2")), "min", "key"),
        ],
    )
    return out.select("f0", F.col("total").alias("f1"), F.col("first.f2").alias("f2"))


def tumbling_count(spark: SparkSession, tables_dir: str, window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Final number of readings per sensor and epoch-aligned window."""
    counted = T.counted_readings(_readings(spark, tables_dir))
    out = tumbling(counted, ["id"], "timestamp", window_ms, [F.count(F.lit(1)).alias("cnt")])
    return out.select("id", "window_end", "cnt")


def sensor_progress_counts(
    spark: SparkSession,
    tables_dir: str,
    window_ms: int = COUNT_WINDOW_MS,
    interval_ms: int = TICK_MS,
    lag_ms: int = WATERMARK_MS,
) -> DataFrame:
    """Per sensor and window: the cumulative count at every watermark tick, then the final one.

    ``eval_time`` is the tick; a row is visible at tick ``e`` when its time is below
    ``e + lag`` - the watermark trailing the newest time by the lag.
    """
    counted = T.counted_readings(_readings(spark, tables_dir))
    return early_counts(counted, ["id"], "timestamp", window_ms, interval_ms, lag_ms).select(
        "id", "window_end", "eval_time", "cnt"
    )


def late_readings(
    spark: SparkSession,
    tables_dir: str,
    delay_ms: int = WATERMARK_MS,
    seq_bucket: int = SEQ_BUCKET,
) -> DataFrame:
    """Readings more than the watermark delay behind the newest earlier reading (by seq, any
    sensor), with how far behind they are: the rows a watermarked stream may drop.

    The newest earlier time is a running maximum over the whole feed in seq order, computed in
    seq buckets so that no task holds the whole feed.
    """
    counted = T.counted_readings(_readings(spark, tables_dir)).select("seq", "id", "timestamp")
    out = running_aggregate(
        counted,
        [],
        bucket_of("seq", seq_bucket),
        ["seq"],
        [Running("newest", F.col("timestamp"), "max", "exclusive")],
    )
    behind = F.col("newest") - F.col("timestamp")
    return out.where(behind > F.lit(delay_ms)).select("seq", "id", "timestamp", behind.alias("behind_ms"))


# ---- control feed, gates and alerts ---------------------------------------------------------

def smoke_level_intervals(
    spark: SparkSession, tables_dir: str, bucket_ms: int = TIME_BUCKET_MS
) -> DataFrame:
    """Each counted control row holds from its time until the next counted row's time in
    (timestamp, seq) order; NULL for the last row."""
    control = scan_control(spark, tables_dir).select("seq", "timestamp", "level")
    out = next_in_order(control, [], "timestamp", "seq", bucket_ms, name="valid_until")
    return out.select("seq", "level", F.col("timestamp").alias("valid_from"), "valid_until")


def _level_at_reading(
    spark: SparkSession, tables_dir: str, readings: DataFrame, bucket_ms: int
) -> DataFrame:
    intervals = smoke_level_intervals(spark, tables_dir, bucket_ms)
    joined = range_lookup(
        readings,
        intervals,
        keys=[],
        time="timestamp",
        start="valid_from",
        end="valid_until",
        width=bucket_ms,
        how="left",
        payload=["level"],
        salt_source="seq",
        times_from=_readings(spark, tables_dir),
    )
    return joined.withColumn("level", F.coalesce(F.col("level"), F.lit("LOW")))


def control_join(spark: SparkSession, tables_dir: str, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Every counted reading with the global smoke level in force at its time (LOW before any
    control row). The control feed becomes validity intervals that are broadcast, so the
    readings are joined where they are read, with no shuffle on their side beyond the seq
    de-duplication."""
    counted = T.counted_readings(_readings(spark, tables_dir)).select("seq", "id", "timestamp", "temperature")
    out = _level_at_reading(spark, tables_dir, counted, bucket_ms)
    return out.select("seq", "id", "timestamp", "temperature", "level")


def fire_alerts(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = ALERT_F,
    bucket_ms: int = TIME_BUCKET_MS,
) -> DataFrame:
    """An alert for each reading above the threshold (strict; NaN never) while the smoke level
    in force is HIGH. The temperature test runs first, at the scan, so only hot readings reach
    the control lookup."""
    t = F.col("temperature")
    hot = (
        T.counted_readings(_readings(spark, tables_dir).where((t > F.lit(threshold)) & ~F.isnan(t)))
        .select("seq", "id", "timestamp", "temperature")
    )
    out = _level_at_reading(spark, tables_dir, hot, bucket_ms).where(F.col("level") == "HIGH")
    return out.select(fire_message("id", "timestamp", "temperature").alias("message"), "timestamp")


def gate_open_intervals(
    spark: SparkSession, tables_dir: str, bucket_ms: int = TIME_BUCKET_MS
) -> DataFrame:
    """Per sensor, the maximal intervals ``[open_from, open_until)`` during which some switch
    holds its gate open; overlapping or touching switches merge."""
    switches = scan_switches(spark, tables_dir)
    merged = merge_intervals(switches, ["id"], "timestamp", "deadline", "seq", bucket_ms)
    return merged.select("id", "open_from", "open_until")


def gated_readings(spark: SparkSession, tables_dir: str, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Counted readings whose time lies in an open interval of their sensor's gate.

    A reading passes when some switch of its id covers its time, start inclusive and end
    exclusive; the merged open intervals give exactly that set, and a semi join against them
    keeps each reading at most once.
    """
    counted = T.counted_readings(_readings(spark, tables_dir)).select("seq", "id", "timestamp", "temperature")
    gates = gate_open_intervals(spark, tables_dir, bucket_ms)
    passed = range_lookup(
        counted,
        gates,
        keys=["id"],
        time="timestamp",
        start="open_from",
        end="open_until",
        width=bucket_ms,
        how="left_semi",
        salt_source="seq",
        times_from=_readings(spark, tables_dir),
    )
    return passed.select("id", "timestamp", "temperature")
