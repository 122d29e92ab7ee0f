"""The bucketed running aggregate against a brute-force single-window computation."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.functions import bucket_of
from tidewatch.operators.running import SPLIT, Running, running_aggregate, with_even_buckets


def _brute(df, keys, order, how, frame):
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(*order)
    if frame == "inclusive":
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif frame == "exclusive":
        w = w.rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn("r", agg("v").over(w))


rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-50, 400), st.one_of(st.none(), st.integers(-1000, 1000))),
    min_size=0,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([1, 7, 50, 1000]), how=st.sampled_from(["max", "min", "sum"]),
       frame=st.sampled_from(["inclusive", "exclusive", "key"]), keyed=st.booleans())
def test_bucketed_scan_equals_single_window(spark, rows, width, how, frame, keyed):
    data = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, t int, v int, seq int").repartition(3)
    keys = ["k"] if keyed else []
    order = ["t", "seq"]
    got = running_aggregate(df, keys, bucket_of("t", width), order, [Running("r", F.col("v"), how, frame)])
    want = _brute(df, keys, order, how, frame)
    assert sorted(got.select("seq", "r").collect()) == sorted(want.select("seq", "r").collect())


def test_struct_argmax_with_hot_key(spark):
    random.seed(3)
    data = [("hot" if random.random() < 0.5 else f"k{random.randint(0, 9)}", random.randint(0, 10_000),
             random.choice([float("nan"), 1.0, 2.0, random.random() * 100]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "id string, ts long, temp double, seq long")
    nan = F.isnan("temp")
    rank = F.struct(F.when(nan, 0).otherwise(1).alias("ok"), F.when(nan, 0.0).otherwise(F.col("temp")).alias("t"),
                    F.col("ts").alias("ts"), F.col("seq").alias("seq"))
    got = running_aggregate(df, ["id"], bucket_of("ts", 250), ["ts", "seq"], [Running("b", rank, "max")])
    w = Window.partitionBy("id").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("b", F.max(rank).over(w))
    assert sorted(got.select("seq", "b.seq").collect()) == sorted(want.select("seq", "b.seq").collect())


def test_crowded_buckets_are_cut_evenly_with_the_same_result(spark):
    """A hot key with an odd time far away, half of whose rows share one millisecond."""
    rng = random.Random(5)
    times = lambda i: 777 if i % 6 == 1 else rng.randint(0, 1_000_000)
    data = [("hot" if i % 3 else f"k{i % 7}", times(i), float(rng.randint(0, 50)), i) for i in range(6000)]
    df = spark.createDataFrame([*data, ("hot", 10**17, 1.0, 6000)], "id string, ts long, temp double, seq long")
    for target in (500, 20):
        sized = with_even_buckets(df, ["id"], ["ts", "seq"], 1_000_000, target)
        counts = [row["count"] for row in sized.groupBy("id", SPLIT).count().collect()]
        assert max(counts) < 2 * target
        rank = F.struct(F.col("temp").alias("t"), F.col("ts").alias("ts"), F.col("seq").alias("seq"))
        got = running_aggregate(sized, ["id"], F.col(SPLIT), ["ts", "seq"], [Running("b", rank, "max")])
        w = Window.partitionBy("id").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
        want = df.withColumn("b", F.max(rank).over(w))
        assert sorted(got.select("seq", "b.seq").collect()) == sorted(want.select("seq", "b.seq").collect())


def test_keyless_scan_with_small_fanout_matches_brute_force(spark):
    rng = random.Random(8)
    data = [(0, rng.randint(0, 3000), rng.choice([None, rng.randint(-50, 50)]), i) for i in range(1500)]
    df = spark.createDataFrame(data, "k int, t int, v int, seq int").repartition(4)
    for how, frame in [("max", "exclusive"), ("sum", "inclusive"), ("min", "key")]:
        got = running_aggregate(df, [], bucket_of("t", 10), ["t", "seq"], [Running("r", F.col("v"), how, frame)],
                                summary_fanout=3)
        want = _brute(df, [], ["t", "seq"], how, frame)
        assert sorted(got.select("seq", "r").collect()) == sorted(want.select("seq", "r").collect()), (how, frame)
