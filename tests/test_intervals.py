"""Interval lookups (broadcast and salted paths) and interval merging against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import intervals
from tidewatch.operators.intervals import merge_intervals, next_in_order, range_lookup


@pytest.fixture(autouse=True, params=[intervals.FEW_BUCKETS, 0])
def few_buckets(request, monkeypatch):
    """Run each test with intervals copied to all their buckets, and to those with probe rows."""
    monkeypatch.setattr(intervals, "FEW_BUCKETS", request.param)


def _intervals(rng, keys, n):
    rows, seq = [], 0
    for k in keys:
        t = rng.randint(0, 50)
        for _ in range(n):
            a = t + rng.randint(0, 40)
            b = a + rng.randint(0, 60)
            rows.append((k, a, b, seq))
            seq += 1
            t = a
    return rows


def _covered(rows, k, t):
    return any(r[0] == k and r[1] <= t < r[2] for r in rows)


def test_merge_then_semi_lookup_matches_brute_force_on_both_paths(spark):
    rng = random.Random(11)
    keys = ["a", "b", "hot"]
    sw = _intervals(rng, keys, 25)
    sw_df = spark.createDataFrame(sw, "id string, start long, stop long, seq long")
    merged = merge_intervals(sw_df, ["id"], "start", "stop", "seq", width=7)
    m = sorted(tuple(r) for r in merged.collect())
    dense = merge_intervals(sw_df, ["id"], "start", "stop", "seq", width=7, target_rows=3)
    assert sorted(tuple(r) for r in dense.collect()) == m
    for (k1, a1, b1), (k2, a2, b2) in zip(m, m[1:]):
        assert k1 != k2 or b1 < a2  # disjoint and not touching
    probes = [(rng.choice(keys + ["none"]), rng.randint(-10, 2000), i) for i in range(800)]
    p_df = spark.createDataFrame(probes, "id string, ts long, seq long")
    want = sorted(p[2] for p in probes if _covered(sw, p[0], p[1]))
    for limit in (10**6, 0):
        got = range_lookup(p_df, merged, ["id"], "ts", "open_from", "open_until", width=13, how="left_semi",
                           broadcast_bytes=limit, salts=3, salt_source="seq")
        assert sorted(r.seq for r in got.collect()) == want


def test_global_level_lookup_with_ties_and_open_end(spark):
    rng = random.Random(7)
    ctl = [(rng.randint(0, 500), rng.choice(["LOW", "HIGH"]), i) for i in range(120)]
    c_df = spark.createDataFrame(ctl, "ts long, level string, seq long")
    iv = next_in_order(c_df, [], "ts", "seq", width=17, name="until")
    probes = [(rng.randint(-20, 700), i) for i in range(600)]
    p_df = spark.createDataFrame(probes, "t long, pid long")

    def brute(t):
        best = max((c for c in ctl if c[0] <= t), key=lambda c: (c[0], c[2]), default=None)
        return best[1] if best else "LOW"

    want = sorted((pid, brute(t)) for t, pid in probes)
    for limit in (10**6, 0):
        got = range_lookup(p_df, iv, [], "t", "ts", "until", width=17, how="left", payload=["level"],
                           broadcast_bytes=limit, salts=4, salt_source="pid")
        rows = got.select("pid", F.coalesce("level", F.lit("LOW")).alias("level")).collect()
        assert sorted(tuple(r) for r in rows) == want
