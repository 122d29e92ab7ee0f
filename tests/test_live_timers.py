"""Live jobs that act when nothing arrives: reports at every second, and gates that close by themselves."""

import time

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import sensors as plans
from tidewatch.sources import schemas
from tidewatch.sources.tables import read_stream_table
from tidewatch.streaming import sensors as live

BASE = 1_704_067_200_000


def add(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def stream(spark, folder, table):
    return read_stream_table(spark, str(folder), table, maxFilesPerTrigger="1", recursiveFileLookup="true")


@pytest.mark.parametrize("cuts", [[], [3, 4, 9], list(range(1, 14))])
def test_live_counts_come_every_second_wherever_batches_are_cut(spark, tmp_path, tables, cuts):
    # Sensor "a" is silent for 20 seconds; its count is still reported in each of them.
    times = [0, 400, 900, 1500, 4999, 5000, 5001, 26_000, 29_999, 30_000, 30_001, 61_000, 61_500]
    rows = [("b" if k in (3, 10) else "a", BASE + t, 1.0, k) for k, t in enumerate(times)]
    end = ("z", BASE + 10**7, 0.0, 99)
    for first, last in zip([0, *cuts], [*cuts, len(rows)]):
        if rows[first:last]:
            add(spark, tmp_path / "in", f"part-{first:05d}", rows[first:last], schemas.READINGS)
            time.sleep(0.05)
    add(spark, tmp_path / "in", "part-99999", [end], schemas.READINGS)
    out = live.progress_counts_stream(stream(spark, tmp_path / "in", "readings"))
    query = live.run_append(out, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True})
    assert query.awaitTermination(300) and query.exception() is None
    got = sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).where("id != 'z'").collect()))
    want = sorted(map(tuple, plans.sensor_progress_counts(spark, tables(readings=rows)).collect()))
    assert got == want


def until(query, condition, seconds=120):
    """Wait for a condition on a running stream."""
    end = time.monotonic() + seconds
    while not condition():
        assert query.exception() is None and time.monotonic() < end
        time.sleep(0.2)


def test_live_gate_closes_by_itself_and_counts_copies_once(spark, tmp_path):
    readings, switches, out = tmp_path / "readings", tmp_path / "switches", str(tmp_path / "out")
    add(spark, switches, "part-0", [("a", BASE, 12_000, 0), ("c", BASE, 2**63 - 1, 1)], schemas.SWITCHES)
    add(spark, readings, "part-0", [("a", BASE, 1.0, 0), ("b", BASE, 2.0, 1), ("c", BASE, 3.0, 2)], schemas.READINGS)
    gate = live.processing_time_gate_stream(stream(spark, readings, "readings"), stream(spark, switches, "switches"))
    query = live.run_append(gate, out, str(tmp_path / "ck"), {"processingTime": "0 seconds"})

    def open_gates():
        operators = (query.lastProgress or {}).get("stateOperators", [])
        return next((op["numRowsTotal"] for op in operators if op["operatorName"] == "applyInPandasWithState"), None)

    def read():
        return sum(p["numInputRows"] for p in {p["batchId"]: p for p in query.recentProgress}.values())

    try:
        until(query, lambda: read() >= 5)
        until(query, lambda: open_gates() == 1)  # no row for "a" has come, and its gate is gone
        add(spark, readings, "part-1", [("a", BASE, 4.0, 3), ("c", BASE, 3.0, 2), ("c", BASE, 5.0, 4)], schemas.READINGS)
        seen = query.lastProgress["batchId"]
        until(query, lambda: spark.read.parquet(out).where("seq = 4").count() == 1 and query.lastProgress["batchId"] > seen + 1)
    finally:
        query.stop()
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [0, 2, 4]


def test_ingest_state_follows_the_gaps(spark, tmp_path):
    """Copies and rows of any lateness, with one offset that never comes."""
    batches = [[5, 0, 1, 2, 3], [0, 300, 299], [4, 5, 4], list(range(6, 250)), [*range(251, 299), 2]]
    for k, batch in enumerate(batches):
        rows = [("s" if n % 2 else "", None if n == 3 else BASE - n, -0.0 if n == 1 else float("nan") if n == 2 else n / 7, n) for n in batch]
        add(spark, tmp_path / "in", f"part-{k}", rows, schemas.READINGS)
        time.sleep(0.05)
    outputs = live.scan_readings_outputs(stream(spark, tmp_path / "in", "readings"))
    queries = live.run_two_outputs(outputs, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True})
    for query in queries:
        assert query.awaitTermination(300) and query.exception() is None
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= live.OFFSET_LANES
    clean = {r.seq: r for r in spark.read.parquet(str(tmp_path / "out/clean")).collect()}
    assert spark.read.parquet(str(tmp_path / "out/clean")).count() == len(clean)
    assert sorted(clean) == [n for n in range(301) if n not in (3, 250)]
    assert str(clean[1].temperature) == "-0.0" and clean[2].temperature != clean[2].temperature
    assert all(clean[n].temperature == n / 7 and clean[n].timestamp == BASE - n for n in clean if n > 3)
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [3]
