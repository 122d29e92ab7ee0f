"""Boundary, tie and empty-match cases on small hand-made tables."""

import math

import pytest
from tidewatch.plans import sensors as S


def _key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_running_sum_keeps_first_tag(spark, tables):
    d = tables(triples=[(1, 2, 2, 0), (2, 3, 1, 1), (2, 2, 4, 2), (1, 5, 3, 3), (1, 5, 3, 3)])
    assert _sorted(S.keyed_running_totals(spark, d)) == sorted([(1, 2, 2), (2, 3, 1), (2, 5, 1), (1, 7, 2)])


def test_running_sum_nulls_and_wide_sums(spark, tables):
    big = 2**31 - 1
    d = tables(triples=[(7, None, None, 0), (7, big, 5, 1), (7, big, 1, 2), (8, None, 3, 3)])
    assert _sorted(S.keyed_running_totals(spark, d)) == sorted(
        [(7, None, None), (7, big, None), (7, 2 * big, None), (8, None, 3)], key=_key
    )


def test_avg_celsius_one_second_windows(spark, tables):
    d = tables(readings=[("sensor_1", 0, 32.0, 0), ("sensor_2", 500, 68.0, 1), ("sensor_1", 999, 212.0, 2),
                         ("sensor_1", 1000, 50.0, 3), ("sensor_1", 1000, 50.0, 3), ("sensor_1", None, 50.0, 4),
                         ("sensor_1", 2500, None, 5)])
    assert _sorted(S.avg_celsius(spark, d)) == [("sensor_1", 1000, 50.0), ("sensor_1", 2000, 10.0),
                                                ("sensor_2", 1000, 20.0)]


def test_record_highs_newer_wins_ties_and_nan_ranks_lowest(spark, tables):
    d = tables(readings=[("s1", 1000, 70.0, 0), ("s1", 2000, 65.0, 1), ("s1", 3000, 70.0, 2),
                         ("s1", 4000, 80.0, 3), ("s2", 4000, 10.0, 4), ("s3", 1, float("nan"), 5),
                         ("s3", 2, -459.67, 6), ("s3", 3, float("nan"), 7)])
    rows = S.sensor_record_highs(spark, d).collect()
    got = sorted((r.id, r.timestamp, r.temperature) for r in rows if r.id != "s3")
    assert got == [("s1", 1000, 70.0), ("s1", 1000, 70.0), ("s1", 3000, 70.0), ("s1", 4000, 80.0),
                   ("s2", 4000, 10.0)]
    s3 = [r for r in rows if r.id == "s3"]
    assert sorted((r.timestamp, math.isnan(r.temperature)) for r in s3) == [(1, True), (2, False), (2, False)]


def test_threshold_is_inclusive_and_rejects_nan(spark, tables):
    d = tables(readings=[("a", 1, 24.99, 0), ("a", 2, 25.0, 1), ("a", 3, 25.01, 2), ("a", 4, float("nan"), 3),
                         ("a", 5, None, 4), ("a", 2, 25.0, 1)])
    assert [r.temperature for r in S.filter_threshold(spark, d).orderBy("timestamp").collect()] == [25.0, 25.0, 25.01]


def test_fire_alerts_follow_level_in_force(spark, tables):
    d = tables(
        smoke_levels=[(2000, "HIGH", 0), (4000, "LOW", 1), (3000, "high", 2), (None, "HIGH", 3)],
        readings=[("sensor_1", 1000, 120.0, 0), ("sensor_1", 2000, 101.0, 1), ("sensor_2", 3000, 100.0, 2),
                  ("sensor_2", 3500, 100.5, 3), ("sensor_1", 4000, 130.0, 4), ("sensor_3", 2500, float("nan"), 5)],
    )
    assert _sorted(S.fire_alerts(spark, d)) == [
        ("Risk of fire! (sensor_1, 2000, 101.0)", 2000),
        ("Risk of fire! (sensor_2, 3500, 100.5)", 3500),
    ]


def test_control_join_ties_and_default(spark, tables):
    d = tables(
        smoke_levels=[(2000, "HIGH", 5), (2000, "LOW", 9), (5000, "HIGH", 10)],
        readings=[("a", 1999, 1.0, 0), ("a", 2000, 1.0, 1), ("a", 4999, 1.0, 2), ("a", 9_000_000, 1.0, 3)],
    )
    got = {r.seq: r.level for r in S.control_join(spark, d).collect()}
    assert got == {0: "LOW", 1: "LOW", 2: "LOW", 3: "HIGH"}
    iv = _sorted(S.smoke_level_intervals(spark, d))
    assert iv == [(5, "HIGH", 2000, 2000), (9, "LOW", 2000, 5000), (10, "HIGH", 5000, None)]


def test_timed_gate_extends_never_shortens(spark, tables):
    d = tables(
        switches=[("s2", 1000, 10000, 0), ("s7", 1000, 60000, 1), ("s2", 5000, 1000, 2), ("s2", 9000, 5000, 3),
                  ("s2", 20000, 1000, 4), ("s2", 30000, 0, 5), ("s2", None, 10, 6)],
        readings=[("s2", 500, 1.0, 0), ("s2", 1000, 1.0, 1), ("s2", 7000, 1.0, 2), ("s2", 13999, 1.0, 3),
                  ("s2", 14000, 1.0, 4), ("s2", 20500, 1.0, 5), ("s7", 60999, 1.0, 6), ("s7", 61000, 1.0, 7),
                  ("s3", 2000, 1.0, 8), ("s2", 30000, 1.0, 9)],
    )
    got = sorted((r.id, r.timestamp) for r in S.gated_readings(spark, d).collect())
    assert got == [("s2", 1000), ("s2", 7000), ("s2", 13999), ("s2", 20500), ("s7", 60999)]
    assert _sorted(S.gate_open_intervals(spark, d)) == [("s2", 1000, 14000), ("s2", 20000, 21000),
                                                       ("s7", 1000, 61000)]


def test_very_long_intervals_cost_no_more_than_short_ones(spark, tables):
    late = 1_772_409_600_000
    d = tables(
        smoke_levels=[(0, "HIGH", 0), (late + 5, "LOW", 1)],
        switches=[("a", 0, 10**15, 0), ("b", late, 10, 1)],
        readings=[("a", late, 101.0, 0), ("b", late + 9, 101.0, 1), ("b", late + 10, 101.0, 2), ("a", -1, 1.0, 3)],
    )
    assert {r.seq: r.level for r in S.control_join(spark, d).collect()} == {0: "HIGH", 1: "LOW", 2: "LOW", 3: "LOW"}
    assert sorted((r.id, r.timestamp) for r in S.gated_readings(spark, d).collect()) == [("a", late), ("b", late + 9)]


@pytest.mark.parametrize("lag, expected", [
    (5000, [(23000, 2), (24000, 2)] + [(e, 3) for e in range(25000, 30001, 1000)]),
    (0, [(28000, 2), (29000, 2), (30000, 3)]),
])
def test_early_firing_counts(spark, tables, lag, expected):
    d = tables(readings=[("k", 27200, 1.0, 0), ("k", 27900, 1.0, 1), ("k", 29000, 1.0, 2)])
    got = sorted((r.eval_time, r.cnt) for r in S.sensor_progress_counts(spark, d, lag_ms=lag).collect())
    assert got == expected


def test_late_readings_against_newest_earlier(spark, tables):
    d = tables(readings=[("a", 10000, 1.0, 0), ("b", 5000, 1.0, 1), ("a", 4999, 1.0, 2), ("c", 20000, 1.0, 3),
                         ("a", 1, None, 4), ("a", 14000, 1.0, 5)])
    assert _sorted(S.late_readings(spark, d)) == [(2, "a", 4999, 5001), (5, "a", 14000, 6000)]


def test_split_ids_positions(spark, tables):
    d = tables(readings=[("a__b", 1, 1.0, 0), ("__", 1, 1.0, 1), ("", 1, 1.0, 2), ("x_", 1, 1.0, 3)])
    assert _sorted(S.split_ids(spark, d)) == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (2, 0, ""), (3, 0, "x")]


def _event(session, t, name, params, extra=""):
    """A made-up event payload for the tests."""
    import json
    return json.dumps({"app": "shop", "channel": "WEB", "deviceId": "d", "sessionId": session, "eventId": "e",
                       "eventTime": t, "eventName": name, "params": params}) + extra


def test_broker_values_are_bytes_and_rejects_keep_them(spark):
    from tidewatch.streaming import clickstream as live

    # Made-up values: one event, the same with a broken character, and text that is no event.
    event = _event("Sé", 100, "addToCart", {"price": "1"}).encode()
    values = [event, event.replace(b"shop", b"sh\xffp"), b"null", b""]
    rows = [(None, v, "addToCart", 0, k) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert [(r.offset, r.sessionId, r.params) for r in live.broker_events(df).collect()] == [(0, "Sé", {"price": "1"})]
    assert [(r.offset, bytes(r.value)) for r in live.broker_rejects(df).orderBy("offset").collect()] == list(enumerate(values))[1:]
