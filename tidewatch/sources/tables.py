"""Readers for the tables folder, and the cleaning rules shared by every job.

A *tables folder* holds one Parquet dataset per table name. Each reader applies the declared
schema, so a column missing from the files reads as NULL instead of failing later, and Spark
prunes columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import time_of_millis
from tidewatch.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, **options: str) -> DataFrame:
    """Read a growing folder of Parquet files of one table as a stream, with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(path)


# ---- validity rules -------------------------------------------------------------------------

def usable_reading() -> Column:
    """A reading counts when it has an event time and a temperature (NaN and faults count)."""
    return F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()


def valid_control() -> Column:
    """A control row counts when it has a time and its level is exactly 'LOW' or 'HIGH'."""
    return F.col("timestamp").isNotNull() & F.col("level").isin("LOW", "HIGH")


def valid_switch() -> Column:
    """A switch can open a gate when it has a time and a positive duration."""
    return (
        F.col("timestamp").isNotNull()
        & F.col("duration_ms").isNotNull()
        & (F.col("duration_ms") > 0)
    )


def deadline() -> Column:
    """When a switch closes, exclusive; at most the largest long, however long it lasts."""
    until = F.col("timestamp").cast("decimal(20,0)") + F.col("duration_ms")
    return F.least(until, F.lit(2**63 - 1)).cast("long")


def once_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per source offset.

    A replayed row is an exact copy of its original, same ``seq`` included, so keeping one row
    per distinct *row* keeps exactly one row per ``seq``. Grouping on the columns alone (no
    aggregate over them) lets Spark plan a hash aggregate instead of sorting the table; copies
    collapse map-side before the shuffle, so even a very large group of copies costs one row
    per map task. Callers pass ``seq`` along with the columns they need.
    """
    if "seq" not in df.columns:
        raise ValueError("once_per_seq needs the seq column")
    return df.dropDuplicates()


def once_per_seq_unchanged(readings: DataFrame) -> DataFrame:
    """``once_per_seq`` for readings that are stored as they came.

    Spark groups -0.0 with 0.0 and gives 0.0 for both, so the sign goes along as a column.
    """
    t = F.col("temperature")
    below = F.when(t == 0, t.cast("string") == "-0.0").otherwise(F.lit(False))
    once = once_per_seq(readings.withColumn("_below_zero", below))
    return once.withColumn("temperature", F.when(F.col("_below_zero"), F.lit(-0.0)).otherwise(t)).drop("_below_zero")


def with_event_time(df: DataFrame, millis: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the event-time column: epoch milliseconds as a UTC timestamp, NULL outside the years 1 to 9999."""
    return df.withColumn(name, time_of_millis(millis))


# ---- cleaned inputs -------------------------------------------------------------------------

def counted_readings(raw: DataFrame) -> DataFrame:
    """Readings that count for the analytics: usable, one row per ``seq``.

    The filter runs before the de-duplication so that it reaches the Parquet scan.
    """
    return once_per_seq(raw.where(usable_reading()))


def counted_control(raw: DataFrame) -> DataFrame:
    """Control rows that count: well-formed level and time, one row per ``seq``."""
    return once_per_seq(raw.where(valid_control()))


def counted_switches(raw: DataFrame) -> DataFrame:
    """Switches that can open a gate, one row per ``seq``, with their exclusive deadline."""
    return once_per_seq(raw.where(valid_switch())).withColumn("deadline", deadline())
