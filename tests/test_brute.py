"""Early-firing counts and the as-of join against brute force on random rows."""

import random

from tidewatch.operators.asof import asof_join
from tidewatch.operators.windows import early_counts


def test_early_counts_match_brute_force(spark):
    rng = random.Random(21)
    for size, interval, lag in [(30, 1, 5), (30, 10, 0), (12, 4, 7), (20, 5, 3)]:
        rows = [(rng.choice(["a", "b"]), rng.randint(-40, 200)) for _ in range(150)]
        df = spark.createDataFrame(rows, "id string, t long")
        got = sorted(tuple(r) for r in early_counts(df, ["id"], "t", size, interval, lag)
                     .select("id", "window_end", "eval_time", "cnt").collect())
        want = []
        for key in {"a", "b"}:
            starts = {t - (t % size) for k, t in rows if k == key}
            for s in starts:
                ts = [t for k, t in rows if k == key and s <= t < s + size]
                e = (s - lag - interval) // interval * interval
                while e <= s + size:
                    cnt = sum(1 for t in ts if t < e + lag)
                    if cnt >= 1 and e % interval == 0:
                        want.append((key, s + size, e, cnt))
                    e += interval
        assert got == sorted(want), (size, interval, lag)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(22)
    keys = ["hot"] * 6 + ["k1", "k2", None]
    right = [(rng.choice(keys), rng.choice([None] + list(range(0, 60))), rng.randint(0, 2), i, f"v{i}")
             for i in range(80)]
    left = [(rng.choice(keys + ["none"]), rng.choice([None] + list(range(-5, 70))), 9, 1000 + i) for i in range(300)]
    r_df = spark.createDataFrame(right, "k string, t long, p int, o long, payload string")
    l_df = spark.createDataFrame(left, "k string, t long, p int, o long")
    for width, target in [(7, 1_000_000), (7, 2), (100, 1_000_000)]:
        out = asof_join(l_df, r_df, "k", "t", ["p", "o"], ["payload"], width, target_rows=target)
        got = sorted((r.o, r.v_payload) for r in out.collect())
        want = []
        for k, t, _, o in left:
            cands = [x for x in right if k is not None and t is not None and x[0] == k and x[1] is not None
                     and x[1] <= t]
            best = max(cands, key=lambda x: (x[1], x[2], x[3])) if cands else None
            want.append((o, best[4] if best else None))
        assert got == sorted(want, key=lambda x: (x[0], x[1] or "")), (width, target)
