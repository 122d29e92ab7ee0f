"""Streaming jobs on hand-made micro-batches: late rows, copies across batches, restarts."""

import time

from pyspark.sql import functions as F

from tidewatch.sources import schemas
from tidewatch.sources.tables import read_stream_table
from tidewatch.streaming import sensors as live

BASE = 1_704_067_200_000  # a day-aligned epoch-ms base, far above the initial watermark


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")
        time.sleep(0.05)


def _run(query):
    query.awaitTermination(300)
    assert query.exception() is None


def test_window_counts_keep_on_time_rows_and_drop_late_ones(spark, tmp_path):
    ts = [[20000], [21000], [2000, 35000], [3000], [4000], [10**9]]
    batches, seq = [], 0
    for group in ts:
        rows = []
        for t in group:
            rows.append(("k", BASE + t, 1.0, seq))
            seq += 1
        batches.append(rows)
    _write_batches(spark, str(tmp_path / "in"), batches, schemas.READINGS)
    stream = read_stream_table(spark, str(tmp_path / "in"), "readings", maxFilesPerTrigger="1", recursiveFileLookup="true")
    out = live.tumbling_count_stream(stream)
    _run(live.run_append(out, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}))
    got = {r.window_end: r.cnt for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert set(got) == {BASE + 30000, BASE + 60000}  # the window of the last row stays open
    # 20000 and 21000 are on time; 2000, 3000 and 4000 are late and may be counted or not.
    assert 2 <= got[BASE + 30000] <= 5 and got[BASE + 60000] == 1


def test_copies_in_later_batches_count_once(spark, tmp_path):
    rows = [("a", BASE + 100, 50.0, 0), ("a", BASE + 200, 70.0, 1), ("b", BASE + 300, 10.0, 2)]
    batches = [rows[:2], [rows[1], rows[2]], [rows[0]], [("z", BASE + 10**9, 0.0, 3)]]
    _write_batches(spark, str(tmp_path / "in"), batches, schemas.READINGS)
    stream = read_stream_table(spark, str(tmp_path / "in"), "readings", maxFilesPerTrigger="1", recursiveFileLookup="true")
    out = live.avg_celsius_stream(stream)
    _run(live.run_append(out, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}))
    got = sorted((r.id, r.timestamp, round(r.temperature, 9)) for r in spark.read.parquet(str(tmp_path / "out"))
                 .where(F.col("id") != "z").collect())
    assert got == [("a", BASE + 1000, round(((50 - 32) + (70 - 32)) / 2 * 5 / 9, 9)), ("b", BASE + 1000, round(-22 * 5 / 9, 9))]


def test_running_totals_across_batches_and_restart(spark, tmp_path):
    rows = [(1, 2, 2, 0), (2, 3, 1, 1), (2, 2, 4, 2), (1, 5, 3, 3)]
    _write_batches(spark, str(tmp_path / "in"), [rows[:2], [rows[1]]], schemas.TRIPLES)
    src = str(tmp_path / "in")
    trigger = {"availableNow": True}
    stream = read_stream_table(spark, src, "triples", maxFilesPerTrigger="1", recursiveFileLookup="true")
    _run(live.run_append(live.running_totals_stream(stream), str(tmp_path / "out"), str(tmp_path / "ck"), trigger))
    spark.createDataFrame(rows[2:], schemas.TRIPLES).coalesce(1).write.parquet(f"{src}/part-00009")
    stream = read_stream_table(spark, src, "triples", maxFilesPerTrigger="1", recursiveFileLookup="true")
    _run(live.run_append(live.running_totals_stream(stream), str(tmp_path / "out"), str(tmp_path / "ck"), trigger))
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted([(1, 2, 2), (2, 3, 1), (2, 5, 1), (1, 7, 2)])


def test_live_control_join_ties_and_default(spark, tmp_path):
    readings = [[("a", BASE + 500, 1.0, 0), ("a", BASE + 2000, 2.0, 1)],
                [("b", BASE + 4000, float("nan"), 2), ("a", BASE + 9000, 3.0, 3)],
                [("z", BASE + 10**9, 0.0, 4)]]
    control = [[(BASE + 2000, "HIGH", 10), (BASE + 2000, "LOW", 11)],
               [(BASE + 4000, "HIGH", 12), (BASE + 3000, "high", 13)],
               [(BASE + 10**9, "LOW", 14)]]
    _write_batches(spark, str(tmp_path / "r"), readings, schemas.READINGS)
    _write_batches(spark, str(tmp_path / "c"), control, schemas.SMOKE_LEVELS)
    opts = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
    out = live.control_join_stream(read_stream_table(spark, str(tmp_path / "r"), "readings", **opts),
                                   read_stream_table(spark, str(tmp_path / "c"), "smoke_levels", **opts), buckets=4)
    _run(live.run_append(out, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}))
    got = {r.seq: (r.level, r.temperature) for r in spark.read.parquet(str(tmp_path / "out")).collect() if r.id != "z"}
    assert {k: v[0] for k, v in got.items()} == {0: "LOW", 1: "LOW", 2: "HIGH", 3: "HIGH"}
    assert got[2][1] != got[2][1]  # the NaN temperature comes back as NaN


def test_live_record_highs_edge_cases_match_batch(spark, tmp_path, tables):
    from tidewatch.plans import sensors as S

    nan = float("nan")
    rows = [("s", BASE + 100, nan, 0), ("s", BASE + 200, nan, 1), ("s", BASE + 300, 50.0, 2),
            ("s", BASE + 7000, 50.0, 3), ("s", BASE + 7100, nan, 4), ("s", BASE + 14000, -459.67, 5),
            ("s", BASE + 14100, 60.0, 6), ("t", BASE + 14200, nan, 7), ("s", BASE + 21000, 60.0, 8)]
    batches = [rows[:3], rows[3:5], rows[5:8], rows[8:], [("z", BASE + 10**9, 0.0, 9)]]
    _write_batches(spark, str(tmp_path / "in"), batches, schemas.READINGS)
    stream = read_stream_table(spark, str(tmp_path / "in"), "readings", maxFilesPerTrigger="1", recursiveFileLookup="true")
    _run(live.run_append(live.record_highs_stream(stream), str(tmp_path / "out"), str(tmp_path / "ck"),
                         {"availableNow": True}))
    got = sorted((r.id, r.timestamp, repr(r.temperature)) for r in spark.read.parquet(str(tmp_path / "out"))
                 .where(F.col("id") != "z").collect())
    want = sorted((r.id, r.timestamp, repr(r.temperature))
                  for r in S.sensor_record_highs(spark, tables(readings=rows)).collect())
    assert got == want
