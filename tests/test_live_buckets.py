"""Live jobs whose sensors or sessions share a few buckets of state."""

import json
import time

import pandas as pd
import pytest
from tidewatch.plans import sensors as plans
from tidewatch.sources import schemas
from tidewatch.sources.tables import read_stream_table
from tidewatch.streaming import sensors as live

BASE = 1_704_067_200_000


def stream(spark, folder, table, batches):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.TABLES[table]).coalesce(1).write.parquet(f"{folder}/{table}/part-{k}")
        time.sleep(0.05)
    return read_stream_table(spark, f"{folder}/{table}", table, maxFilesPerTrigger="1", recursiveFileLookup="true")


def run(spark, out, folder, buckets):
    """The rows of the stream, which keeps one row of state for each bucket at most."""
    query = live.run_append(out, f"{folder}/out", f"{folder}/ck", {"availableNow": True})
    assert query.awaitTermination(300) and query.exception() is None
    held = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"] if op["operatorName"] == "applyInPandasWithState"]
    assert max(held) <= buckets
    return spark.read.schema(out.schema).parquet(f"{folder}/out")


def readings():
    nan = float("nan")
    return [(f"s{k % 17}", BASE + 50 * k, nan if k % 5 == 0 else float(k * 7919 % 101), k) for k in range(600)]


@pytest.mark.parametrize("job", ["highs", "gate"])
def test_sensors_that_share_a_bucket_stay_apart(spark, tmp_path, tables, job):
    rows = readings()
    batches = [rows[:200], rows[200:450], rows[450:], [("z", BASE + 10**8, 0.0, 10**6)]]
    source = stream(spark, tmp_path / "live", "readings", batches)
    if job == "highs":
        got = run(spark, live.record_highs_stream(source, buckets=3), tmp_path, 3)
        want = plans.sensor_record_highs(spark, tables(readings=rows))
    else:
        # One gate never closes; others overlap, or open again.
        switches = [("s0", BASE + 1000, 2**63 - 1, 0), ("s1", BASE, 9000, 1), ("s1", BASE + 2000, 500, 2), ("s1", BASE + 20_000, 3000, 3), ("s2", BASE + 25_000, 1, 4)]
        gates = stream(spark, tmp_path / "live", "switches", [switches[:3], switches[3:], [("z", BASE + 10**8, 1, 9)]])
        got = run(spark, live.gated_readings_stream(source, gates, buckets=3), tmp_path, 3)
        want = plans.gated_readings(spark, tables(readings=rows, switches=switches))
    columns = ["id", "timestamp", "temperature"]
    got, want = (sorted(map(repr, map(tuple, df.where("id != 'z'").select(columns).collect()))) for df in (got, want))
    assert got == want and got
