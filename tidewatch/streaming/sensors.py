"""Structured Streaming forms of the sensor jobs.

Each ``*_stream`` function turns streaming input DataFrames (read with the declared schemas,
for example by ``tables.read_stream_table``) into a streaming result; ``run_*`` functions start
the job with a checkpoint and a restart-safe sink.

Event time and lateness. The feeds trail their newest event time by a bounded delay (5 s).
Spark drops a row whose event time is *at or below* the watermark, while a row exactly the
delay behind the newest one is still on time; the watermark therefore trails by the delay plus
one millisecond, so every on-time row is kept.

Replayed copies. A replay repeats a row with its ``seq`` (source offset). Jobs with event time
drop copies with ``dropDuplicatesWithinWatermark`` on ``seq``: a copy shares its original's
event time, so it is either caught by the de-duplication state or below the watermark.
Ingest jobs must not drop late rows, so they remember which offsets they have seen, in compressed
blocks of one bit each; a micro-batch touches only the blocks of its own offsets. Running totals, which Spark does
not allow to follow that step, remember every ``seq`` on the disks of the state store (see
``configure_streaming``). The live gate goes by the clock: copies count as such for an hour.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewatch.functions import fire_message, split_tokens, time_of_millis, to_celsius
from tidewatch.sources import tables as T
from tidewatch.streaming import processors as P
from tidewatch.streaming.sinks import start_append, start_outputs
from tidewatch.streaming.shipping import ship_processors

DELAY_MS = 5_000
# Spark drops rows at or below the watermark; on-time rows may sit exactly DELAY_MS behind.
WATERMARK = f"{DELAY_MS + 1} milliseconds"
# Hash buckets that share the global control feed; each holds a copy of every control row.
CONTROL_BUCKETS = 64
# Hash buckets of sensors, whose readings are folded together.
SENSOR_BUCKETS = 128
# Lanes that offsets are dealt over in turn, so that each micro-batch is spread over all of them.
OFFSET_LANES = 64
# Places of a lane that are remembered together.
LANE_BLOCK = 1 << 16


def _once(df: DataFrame) -> DataFrame:
    """One row per ``seq``, however late it or a copy arrives.

    Offset ``n`` is place ``n / lanes`` of lane ``n % lanes``, so each lane sees successive places. They
    are remembered in blocks. Rows pass the state function as text, which keeps every value as it is.
    """
    ship_processors(df.sparkSession)
    lane = F.pmod(F.col("seq"), F.lit(OFFSET_LANES))
    rows = df.select(
        lane.alias("lane"), F.expr(f"(seq - pmod(seq, {OFFSET_LANES})) div {OFFSET_LANES}").alias("at"),
        F.to_json(F.struct(*df.columns)).alias("body"),
    )
    place = F.pmod(F.col("at"), F.lit(LANE_BLOCK))
    rows = rows.select("lane", F.expr(f"(at - pmod(at, {LANE_BLOCK})) div {LANE_BLOCK}").alias("block"), place.alias("place"), "body")
    first = rows.groupBy("lane", "block").applyInPandasWithState(
        partial(P.first_arrivals, places=LANE_BLOCK), P.FIRST_ARRIVALS_OUT, P.FIRST_ARRIVALS_STATE, "append",
        GroupStateTimeout.NoTimeout,
    )
    return first.select(F.from_json("body", df.schema).alias("row")).select("row.*")


def _once_within(df: DataFrame, time: str) -> DataFrame:
    """One row per ``seq`` among the rows that arrive within ``time``, whatever their event times."""
    arrived = df.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", time)
    return arrived.dropDuplicatesWithinWatermark(["seq"])


def _event_time(df: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Event time from epoch ms, watermarked, one row per ``seq``."""
    return (
        df.withColumn("event_time", time_of_millis("timestamp"))
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["seq"])
    )


def _restore_nan(df: DataFrame) -> DataFrame:
    """Put back the NaN temperatures that crossed a pandas state function as flagged NULLs."""
    return df.withColumn(
        "temperature", F.when(F.col("temperature_nan"), F.lit(float("nan"))).otherwise(F.col("temperature"))
    ).drop("temperature_nan")


def counted_reading_stream(readings: DataFrame) -> DataFrame:
    return _event_time(readings.where(T.usable_reading()))


# ---- stateless ingest -----------------------------------------------------------------------

def scan_readings_outputs(readings: DataFrame):
    """The de-duplicated feed and the two derived outputs: clean rows and the quarantine."""
    once = _once(readings)
    outputs = {
        "clean": lambda b: T.with_event_time(b.where(T.usable_reading())).select(
            "seq", "id", "timestamp", "temperature", "event_time"
        ),
        "quarantine": lambda b: b.where(~T.usable_reading()).select("id", "timestamp", "temperature", "seq"),
    }
    return once, outputs


def scan_control_outputs(control: DataFrame):
    once = _once(control)
    valid = F.coalesce(T.valid_control(), F.lit(False))
    outputs = {
        "clean": lambda b: T.with_event_time(b.where(valid)).select("seq", "timestamp", "level", "event_time"),
        "rejects": lambda b: b.where(~valid).select("timestamp", "level", "seq"),
    }
    return once, outputs


def run_two_outputs(stream_and_outputs, root: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Start the clean and the reject output, each an exactly-once file sink under ``root``."""
    once, outputs = stream_and_outputs
    return start_outputs(once, outputs, root, checkpoint, trigger)


def warm_sensor_tokens_stream(readings: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Tokens of the ids of warm readings; stateless apart from the copy de-duplication."""
    t = F.col("temperature")
    warm = readings.where(T.usable_reading() & (t >= F.lit(threshold)) & ~F.isnan(t))
    return _once(warm.select("seq", "id")).select(F.explode(split_tokens("id")).alias("token"))


# ---- watermarked windows --------------------------------------------------------------------

def avg_celsius_stream(readings: DataFrame, window_ms: int = 1_000) -> DataFrame:
    """Celsius means per sensor and window, each emitted once when the watermark closes it."""
    r = counted_reading_stream(readings)
    w = F.window("event_time", f"{window_ms} milliseconds")
    return r.groupBy("id", w.alias("w")).agg(F.avg(to_celsius("temperature")).alias("temperature")).select(
        "id", F.unix_millis(F.col("w.end")).alias("timestamp"), "temperature"
    )


def tumbling_count_stream(readings: DataFrame, window_ms: int = 30_000) -> DataFrame:
    """Final reading count per sensor and window, emitted once when the watermark closes it."""
    r = counted_reading_stream(readings)
    w = F.window("event_time", f"{window_ms} milliseconds")
    return r.groupBy("id", w.alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        "id", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt"
    )


def progress_counts_stream(readings: DataFrame, window_ms: int = 30_000) -> DataFrame:
    """Early-firing counts: per sensor and window, the running count at every second of the
    watermark, then the final count when it reaches the window end."""
    ship_processors(readings.sparkSession)
    r = counted_reading_stream(readings).withColumn(
        "window_end", F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(window_ms)) + F.lit(window_ms)
    )
    return r.select("id", "window_end", "timestamp", "event_time").groupBy("id", "window_end").applyInPandasWithState(
        P.progress_counts, P.PROGRESS_OUT, P.PROGRESS_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# ---- keyed state in order -------------------------------------------------------------------

def _sensor_bucket(buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")


def record_highs_stream(readings: DataFrame, buckets: int = SENSOR_BUCKETS) -> DataFrame:
    """After each kept reading, the hottest reading of its sensor so far, folded in
    (timestamp, seq) order once the watermark passes the readings."""
    ship_processors(readings.sparkSession)
    r = counted_reading_stream(readings).select(
        _sensor_bucket(buckets), "id", "timestamp", "temperature", "seq", "event_time"
    )
    return _restore_nan(r.groupBy("bucket").applyInPandasWithState(
        P.record_highs, P.RECORD_HIGHS_OUT, P.RECORD_HIGHS_STATE, "append", GroupStateTimeout.EventTimeTimeout
    ))


def running_totals_stream(triples: DataFrame) -> DataFrame:
    """Per key f0 in arrival (seq) order: running 64-bit sum of f1 and the key's first f2."""
    ship_processors(triples.sparkSession)
    return triples.dropDuplicates(["seq"]).groupBy("f0").applyInPandasWithState(
        P.running_totals, P.RUNNING_TOTALS_OUT, P.RUNNING_TOTALS_STATE, "append", GroupStateTimeout.NoTimeout
    )


def control_join_stream(readings: DataFrame, control: DataFrame, buckets: int = CONTROL_BUCKETS) -> DataFrame:
    """Every kept reading with the global smoke level in force at its time (LOW before any).

    Streaming has no broadcast state, so readings are spread evenly over ``buckets`` buckets
    by ``seq`` and every control row is copied into each bucket; the control feed is one row a
    second, so the copies stay small while the readings scale out.
    """
    ship_processors(readings.sparkSession)
    r = counted_reading_stream(readings).select(
        F.pmod(F.xxhash64("seq"), F.lit(buckets)).alias("bucket"),
        F.lit(1).alias("side"), "seq", "id", "timestamp", "temperature",
        F.lit(None).cast("string").alias("level"), "event_time",
    )
    c = _event_time(control.where(T.valid_control())).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"),
        F.lit(0).alias("side"), "seq", F.lit(None).cast("string").alias("id"), "timestamp",
        F.lit(None).cast("double").alias("temperature"), "level", "event_time",
    )
    return _restore_nan(r.unionByName(c).groupBy("bucket").applyInPandasWithState(
        P.control_level, P.CONTROL_OUT, P.CONTROL_STATE, "append", GroupStateTimeout.EventTimeTimeout
    ))


def fire_alerts_stream(
    readings: DataFrame, control: DataFrame, threshold: float = 100.0, buckets: int = CONTROL_BUCKETS
) -> DataFrame:
    """Alerts for kept readings above the threshold while the level in force is HIGH. The
    temperature test runs before the stateful join, so only hot readings are held in state."""
    t = F.col("temperature")
    hot = readings.where((t > F.lit(threshold)) & ~F.isnan(t))
    joined = control_join_stream(hot, control, buckets)
    return joined.where(F.col("level") == "HIGH").select(
        fire_message("id", "timestamp", "temperature").alias("message"), "timestamp"
    )


def gated_readings_stream(readings: DataFrame, switches: DataFrame, buckets: int = SENSOR_BUCKETS) -> DataFrame:
    """Kept readings covered by a kept switch of their sensor, in event time; gate state is
    freed once the gate has closed below the watermark."""
    ship_processors(readings.sparkSession)
    r = counted_reading_stream(readings).select(
        _sensor_bucket(buckets), "id", F.lit(1).alias("side"), "seq", "timestamp", "temperature",
        F.lit(0).cast("long").alias("deadline"), "event_time",  # without NULLs, deadlines stay exact in pandas
    )
    s = _event_time(switches.where(T.valid_switch())).select(
        _sensor_bucket(buckets), "id", F.lit(0).alias("side"), "seq", "timestamp", F.lit(None).cast("double").alias("temperature"),
        T.deadline().alias("deadline"), "event_time",
    )
    return _restore_nan(r.unionByName(s).groupBy("bucket").applyInPandasWithState(
        P.event_time_gate, P.GATE_OUT, P.GATE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    ))


def processing_time_gate_stream(readings: DataFrame, switches: DataFrame, copies_within: str = "1 hour") -> DataFrame:
    """The live gate on the processing-time clock: a switch opens its sensor for its duration
    from the moment it is processed; readings pass while their sensor's gate is open.

    Timers close the gates, so the stream keeps running micro-batches: stop it yourself instead of
    giving it a trigger that ends with the input."""
    ship_processors(readings.sparkSession)
    r = _once_within(readings.where(T.usable_reading()), copies_within).select(
        "id", F.lit(1).alias("side"), "seq", "timestamp", "temperature", F.lit(None).cast("long").alias("duration_ms")
    )
    s = _once_within(switches.where(T.valid_switch()), copies_within).select(
        "id", F.lit(0).alias("side"), "seq", "timestamp", F.lit(None).cast("double").alias("temperature"), "duration_ms"
    )
    return _restore_nan(r.unionByName(s).groupBy("id").applyInPandasWithState(
        P.processing_time_gate, P.PROCESSING_GATE_OUT, P.PROCESSING_GATE_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    ))


def run_append(stream: DataFrame, path: str, checkpoint: str, trigger=None, **kw) -> StreamingQuery:
    """Start any of the streams above into an exactly-once file sink."""
    return start_append(stream, path, checkpoint, trigger, **kw)
