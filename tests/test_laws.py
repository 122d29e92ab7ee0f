"""Laws the jobs must keep, on the sf0.01 tables and on small random tables."""

import os
import random

from pyspark.sql import functions as F

import support
from tidewatch.plans import sensors as S


def _dir():
    return os.path.join(support.data_root(), "sf0.01")


def test_early_counts_never_fall_and_end_at_the_final_count(spark):
    d = _dir()
    early = S.sensor_progress_counts(spark, d)
    final = S.tumbling_count(spark, d)
    last = early.groupBy("id", "window_end").agg(F.max_by("cnt", "eval_time").alias("last"),
                                                F.max("eval_time").alias("t"))
    joined = last.join(final, ["id", "window_end"], "full")
    assert joined.where((F.col("last") != F.col("cnt")) | F.col("last").isNull() | F.col("cnt").isNull()
                        | (F.col("t") != F.col("window_end"))).count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("id", "window_end").orderBy("eval_time")
    assert early.withColumn("prev", F.lag("cnt").over(w)).where(F.col("cnt") < F.col("prev")).count() == 0


def test_adding_a_switch_never_removes_a_gated_reading(spark, tables, tmp_path):
    rng = random.Random(4)
    readings = [(rng.choice(["a", "b"]), rng.randint(0, 5000), 1.0, i) for i in range(300)]
    switches = [(rng.choice(["a", "b"]), rng.randint(0, 5000), rng.choice([0, 10, 100, 700]), i) for i in range(12)]
    extra = ("a", rng.randint(0, 5000), 400, 99)
    base = tables(readings=readings, switches=switches)
    before = {(r.id, r.timestamp) for r in S.gated_readings(spark, base).collect()}
    more_dir = tmp_path / "more"
    more_dir.mkdir()
    from tidewatch.sources import schemas
    spark.createDataFrame(readings, schemas.READINGS).write.parquet(str(more_dir / "readings.parquet"))
    spark.createDataFrame(switches + [extra], schemas.SWITCHES).write.parquet(str(more_dir / "switches.parquet"))
    after = {(r.id, r.timestamp) for r in S.gated_readings(spark, str(more_dir)).collect()}
    assert before <= after
    brute = {(r[0], r[1]) for r in readings
             if any(s[0] == r[0] and s[2] > 0 and s[1] <= r[1] < s[1] + s[2] for s in switches + [extra])}
    assert after == brute
