"""Starting streaming queries with checkpoints and restart-safe sinks.

* Append sinks use Spark's file sink, whose metadata log commits each micro-batch once, so a
  restart never duplicates or loses output files.
* Jobs with two outputs (clean rows and rejects) run one file-sink query per output, at
  ``{root}/{output}`` with checkpoint ``{checkpoint}/{output}``. Each keeps its own offsets and
  commit log, so either can restart on its own and nothing already written is ever deleted.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

Trigger = dict


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream to a file sink with exactly-once commits."""
    writer = (
        df.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_outputs(
    df: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    fmt: str = "parquet",
) -> list[StreamingQuery]:
    """Start one exactly-once file-sink query per derived output of the stream."""
    return [
        start_append(derive(df), f"{root}/{name}", f"{checkpoint}/{name}", trigger, fmt)
        for name, derive in outputs.items()
    ]


def read_output(spark: SparkSession, root: str, output: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read back the committed rows of one output written by ``start_outputs``."""
    return spark.read.schema(schema).format(fmt).load(f"{root}/{output}")


def keep_progress(spark: SparkSession, batches: int = 100_000) -> None:
    """Have streams started from now on keep a report of that many micro-batches, not just 100."""
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(batches))


def dropped_by_watermark(query: StreamingQuery) -> list[dict]:
    """Rows that each micro-batch of this run dropped as too late.

    Call ``keep_progress`` before the stream starts. If Spark has let go of the first reports by
    then, this fails instead of returning the latest ones only.
    """
    progress = query.recentProgress
    if len(progress) >= int(SparkSession.active().conf.get("spark.sql.streaming.numRecentProgressUpdates")):
        raise RuntimeError("the stream has more micro-batches than reports are kept; see keep_progress")
    rows = []
    for d in progress:
        ops = d.get("stateOperators") or []
        rows.append(
            {
                "batch_id": int(d["batchId"]),
                "input_rows": int(d.get("numInputRows", 0)),
                "dropped_rows": int(sum(op.get("numRowsDroppedByWatermark", 0) for op in ops)),
                "watermark": (d.get("eventTime") or {}).get("watermark"),
            }
        )
    return rows
