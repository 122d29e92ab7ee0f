"""Structured Streaming forms of the clickstream jobs.

Records are decoded with the same ``from_json`` rules as the batch jobs. Event time is the
event's ``eventTime`` (epoch seconds). Carts trail their newest event time by 15 s and session
starts by 0 s; as with the sensor feeds, the watermark sits one millisecond further back,
because Spark drops rows at or below it while a row equal to the newest time is on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewatch.plans.clickstream import merge_session_batch
from tidewatch.sources import events as E
from tidewatch.sources.schemas import CART_PARAMS, SESSION_PARAMS
from tidewatch.streaming import processors as P
from tidewatch.streaming.shipping import ship_processors
from tidewatch.streaming.sinks import start_append, start_outputs

CART_WATERMARK = "15001 milliseconds"
SESSION_WATERMARK = "1 millisecond"
# Hash buckets of sessions; each keeps the histories of its sessions together.
SESSION_BUCKETS = 128


def decode_outputs(records: DataFrame):
    """Per micro-batch: accepted events and rejected records. Nothing is dropped for time."""
    outputs = {
        "accepted": E.decode,
        "rejects": E.rejects,
    }
    return records, outputs


def run_decode(records: DataFrame, root: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Accepted events to ``{root}/accepted`` and rejects to ``{root}/rejects``, each once."""
    stream, outputs = decode_outputs(records)
    return start_outputs(stream, outputs, root, checkpoint, trigger)


def broker_events(records: DataFrame) -> DataFrame:
    """Accepted events of broker records with binary values, with their ``rowTime``. The other
    streams read such records through ``tidewatch.sources.events.from_broker``."""
    return E.decode(E.from_broker(records)).drop("app").withColumn("rowTime", E.rowtime())


def broker_rejects(records: DataFrame) -> DataFrame:
    """Broker records that do not decode, with their bytes unchanged."""
    decoded = E.with_decoded(E.from_broker(records.withColumn("body", F.col("value"))))
    return decoded.where(~F.col("accepted")).select("topic", "partition", "offset", F.col("body").alias("value"))


def run_broker_events(records: DataFrame, root: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Typed events to ``{root}/accepted`` and undecodable records to ``{root}/rejects``, each once."""
    outputs = {"accepted": broker_events, "rejects": broker_rejects}
    return start_outputs(records, outputs, root, checkpoint, trigger)


def route_events_stream(records: DataFrame) -> DataFrame:
    """Accepted events with an eventName, addressed to the destination named by it."""
    ev = E.decode(records).where(F.col("eventName").isNotNull())
    return ev.select(
        F.col("eventName").alias("destination"), "partition", "offset", E.to_json_text(ev).alias("json")
    )


def run_route_events(records: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """One folder per destination (``destination=<eventName>``), each event committed once.

    Folder names cannot tell an empty name from a missing one, so rows also hold ``eventName``.
    """
    routed = route_events_stream(records).withColumn("eventName", F.col("destination"))
    return start_append(routed, path, checkpoint, trigger, partition_by=["destination"])


def run_latest_session(
    spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Keep a keyed session table current: each micro-batch's session-start versions are
    merged into it, and a stored version is only replaced by a newer one."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_session_batch(spark, table_path, batch)

    return (
        records.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def cart_attribution_stream(records: DataFrame, buckets: int = SESSION_BUCKETS) -> DataFrame:
    """Carts joined to the session-start version in force at their event time, keeping each
    session's version history as state; the fifteen attribution strings per cart."""
    ship_processors(records.sparkSession)
    ev = E.decode(records).withColumn("event_time", E.rowtime())
    # Without NULLs, times stay whole numbers in pandas.
    timed = F.col("eventTime").isNotNull() & F.col("sessionId").isNotNull()
    ev = ev.withColumn("timed", timed).withColumn("bucket", F.pmod(F.xxhash64("sessionId"), F.lit(buckets)))
    common = ["bucket", "sessionId", "side", "timed", "eventTime", "partition", "offset", "channel", "deviceId",
              *SESSION_PARAMS, *CART_PARAMS, "event_time"]
    carts = (
        E.carts(ev)
        .withWatermark("event_time", CART_WATERMARK)
        .select(*[c for c in ev.columns if c != "params"], *E.flat_params(CART_PARAMS), F.lit(1).alias("side"),
                *[F.lit(None).cast("string").alias(p) for p in SESSION_PARAMS])
        .select(*common)
    )
    versions = (
        E.session_versions(ev)
        .withWatermark("event_time", SESSION_WATERMARK)
        .select(*[c for c in ev.columns if c != "params"], *E.flat_params(SESSION_PARAMS), F.lit(0).alias("side"),
                *[F.lit(None).cast("string").alias(p) for p in CART_PARAMS])
        .select(*common)
    )
    rows = carts.unionByName(versions).withColumn("eventTime", F.coalesce("eventTime", F.lit(0)))
    return rows.groupBy("bucket").applyInPandasWithState(
        P.cart_attribution, P.CART_OUT, P.CART_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
