"""Standalone entry point for the streaming jobs.

    python -m tidewatch.streaming.jobs stream_avg_celsius \\
        --source readings=/feeds/readings --sink /out/avg --checkpoint /checkpoints/avg

Each ``--source`` names a table and the folder its Parquet files arrive in. Topic records can also
come from a message broker, from their earliest offset on, if Spark's connector for it is installed:
``--source topic_records=kafka://host:9092/sessionStart,addToCart``. The job runs until
stopped (``--trigger processing:5s``) or drains what is there and ends (``--trigger now``);
restarting with the same checkpoint resumes where it stopped, without losing or repeating
output. State is kept in RocksDB.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import configure_streaming
from tidewatch.sources.events import from_broker
from tidewatch.sources.schemas import TOPIC_RECORDS
from tidewatch.sources.tables import read_stream_table
from tidewatch.streaming import clickstream as SC
from tidewatch.streaming import sensors as SS

# Job -> (input tables, kind, builder). Kinds: "append" (file sink), "two" (clean + rejects),
# "decode" (accepted + rejects), "route" (one folder per destination), "upsert" (keyed table).
JOBS = {
    "stream_scan_readings": (["readings"], "two", SS.scan_readings_outputs),
    "stream_scan_control": (["smoke_levels"], "two", SS.scan_control_outputs),
    "stream_warm_sensor_tokens": (["readings"], "append", SS.warm_sensor_tokens_stream),
    "stream_avg_celsius": (["readings"], "append", SS.avg_celsius_stream),
    "stream_tumbling_count": (["readings"], "append", SS.tumbling_count_stream),
    "stream_progress_counts": (["readings"], "append", SS.progress_counts_stream),
    "stream_record_highs": (["readings"], "append", SS.record_highs_stream),
    "stream_running_totals": (["triples"], "append", SS.running_totals_stream),
    "stream_control_join": (["readings", "smoke_levels"], "append", SS.control_join_stream),
    "stream_fire_alerts": (["readings", "smoke_levels"], "append", SS.fire_alerts_stream),
    "stream_gated_readings": (["readings", "switches"], "append", SS.gated_readings_stream),
    "stream_timed_gate": (["readings", "switches"], "append", SS.processing_time_gate_stream),
    "stream_decode_events": (["topic_records"], "decode", None),
    "stream_route_events": (["topic_records"], "route", None),
    "stream_latest_session": (["topic_records"], "upsert", None),
    "stream_cart_attribution": (["topic_records"], "append", SC.cart_attribution_stream),
}


def broker_options(address: str) -> dict[str, str]:
    """Reader options for ``kafka://servers/topics``, both separated by commas."""
    servers, _, topics = address.removeprefix("kafka://").partition("/")
    if not servers or not topics:
        raise ValueError(f"a broker's address is kafka://servers/topics, not {address}")
    return {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": "earliest"}


def read_source(spark: SparkSession, table: str, place: str) -> DataFrame:
    """A table's live rows from a folder or, for topic records, from a broker."""
    if not place.startswith("kafka://"):
        return read_stream_table(spark, place, table)
    if table != "topic_records":
        raise ValueError(f"{table} can't be read from a broker")
    records = spark.readStream.format("kafka").options(**broker_options(place)).load()
    return from_broker(records).select(*TOPIC_RECORDS.names)


def _trigger(text: str) -> dict:
    if text == "now":
        return {"availableNow": True}
    if text.startswith("processing:"):
        return {"processingTime": text.split(":", 1)[1]}
    raise ValueError(f"unknown trigger {text}")


def start(spark: SparkSession, job: str, sources: dict[str, str], sink: str, checkpoint: str, trigger: dict):
    tables, kind, build = JOBS[job]
    streams = [read_source(spark, t, sources[t]) for t in tables]
    if sink == "-" and kind == "append":
        return (
            build(*streams).writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger).start()
        )
    if kind == "append":
        return SS.run_append(build(*streams), sink, checkpoint, trigger)
    if kind == "two":
        return SS.run_two_outputs(build(*streams), sink, checkpoint, trigger)
    if kind == "decode":
        return SC.run_decode(streams[0], sink, checkpoint, trigger)
    if kind == "route":
        return SC.run_route_events(streams[0], sink, checkpoint, trigger)
    return SC.run_latest_session(spark, streams[0], sink, checkpoint, trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", action="append", required=True, help="table=folder or table=kafka://servers/topics, once per input table")
    parser.add_argument("--sink", required=True, help="output folder, or - to print appended rows")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger", default="processing:5 seconds")
    args = parser.parse_args(argv)
    sources = dict(s.split("=", 1) for s in args.source)
    # RocksDB keeps per-key state (waiting rows, version histories) off the JVM heap.
    spark = configure_streaming(SparkSession.builder.appName(f"tidewatch-{args.job}").getOrCreate())
    started = start(spark, args.job, sources, args.sink, args.checkpoint, _trigger(args.trigger))
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


if __name__ == "__main__":
    main()
