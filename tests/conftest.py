import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))
os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewatch-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small hand-made tables into a fresh tables folder and return its path."""
    from tidewatch.sources import schemas

    def make(**rows):
        for name, data in rows.items():
            spark.createDataFrame(data, schemas.TABLES[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return make
