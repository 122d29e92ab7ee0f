"""Standalone entry point: run one batch job over a tables folder and write its outputs.

    python -m tidewatch.jobs avg_celsius --tables /data/tables --out /data/out

Each job writes its result to ``{out}/{job}`` as Parquet (``--format`` changes that); the
folder must not exist yet, since the runner never replaces data it did not write. Jobs
with a reject or quarantine table also write ``{out}/{job}_rejects``. ``session_versions_upsert``
merges the records into the keyed session table at ``{out}/session_versions_upsert``, run
after run. ``route_events`` writes
one folder per destination (``destination=<eventName>``); ``latest_session_version`` is also
saved as a table when ``--table`` is given.
"""

from __future__ import annotations

import argparse
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans import clickstream as C
from tidewatch.plans import recommendations
from tidewatch.plans import reports as R
from tidewatch.plans import sensors as S
from tidewatch.sources import tables as T

Job = Callable[[SparkSession, str], DataFrame]

# Result of each job, and its reject table where it has one.
JOBS: dict[str, tuple[Job, Job | None]] = {
    "scan_readings": (S.scan_readings, S.quarantined_readings),
    "scan_control": (S.scan_control, S.rejected_control),
    "scan_switches": (S.scan_switches, S.rejected_switches),
    "filter_threshold": (S.filter_threshold, None),
    "project_id": (S.project_id, None),
    "to_celsius": (S.celsius_readings, None),
    "split_ids": (S.split_ids, None),
    "avg_celsius": (S.avg_celsius, None),
    "warm_sensor_tokens": (S.warm_sensor_tokens, None),
    "sensor_record_highs": (S.sensor_record_highs, None),
    "keyed_running_totals": (S.keyed_running_totals, None),
    "tumbling_count": (S.tumbling_count, None),
    "sensor_progress_counts": (S.sensor_progress_counts, None),
    "late_readings": (S.late_readings, None),
    "smoke_level_intervals": (S.smoke_level_intervals, None),
    "control_join": (S.control_join, None),
    "fire_alerts": (S.fire_alerts, None),
    "gate_open_intervals": (S.gate_open_intervals, None),
    "gated_readings": (S.gated_readings, None),
    "decode_events": (C.decode_events, C.rejected_records),
    "scan_json_topic": (C.scan_json_topic, None),
    "encode_events": (C.encode_events, None),
    "route_events": (C.route_events, None),
    "flatten_params": (C.flatten_params, None),
    "event_rowtime": (C.event_rowtime, None),
    "latest_session_version": (C.latest_session_version, None),
    "asof_session_match": (C.asof_session_match, None),
    "cart_attribution": (C.cart_attribution, None),
    "fire_incidents": (R.fire_incidents, None),
    "late_average_repair": (R.late_average_repair, None),
    "published_averages": (R.published_averages, None),
    "sensor_health": (R.sensor_health, None),
    "price_history": (R.price_history, None),
    "related_products": (recommendations.related_products, None),
    "referrer_conversion": (R.referrer_conversion, None),
    "seller_cart_value": (R.seller_cart_value, R.unreadable_carts),
}


def run(spark: SparkSession, job: str, tables: str, out: str, fmt: str = "parquet", table: str | None = None) -> None:
    if job == "session_versions_upsert":
        # Incremental load: merge this folder's records into the keyed table kept at
        # {out}/session_versions_upsert. Re-running the same records changes nothing.
        records = T.read_table(spark, tables, "topic_records")
        C.merge_session_batch(spark, f"{out.rstrip('/')}/{job}", records)
        return
    result, rejects = JOBS[job]
    df = result(spark, tables)
    if out == "-":
        df.show(n=50, truncate=False)
        return
    # Outputs must not exist yet: the runner never replaces data it did not write.
    target = f"{out.rstrip('/')}/{job}"
    if job == "route_events":
        # Folder names cannot tell an empty name from a missing one, so rows hold it as well.
        df = df.withColumn("eventName", F.col("destination"))
        df.write.mode("errorifexists").partitionBy("destination").format(fmt).save(target)
    else:
        df.write.mode("errorifexists").format(fmt).save(target)
    if rejects is not None:
        rejects(spark, tables).write.mode("errorifexists").format(fmt).save(f"{target}_rejects")
    if table and job == "latest_session_version":
        df.write.mode("errorifexists").saveAsTable(table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*JOBS, "session_versions_upsert"]))
    parser.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--out", required=True, help="output folder, or - to print the first rows")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--table", default=None, help="also save the result as this table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewatch-{args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.out, args.format, args.table)


if __name__ == "__main__":
    main()
