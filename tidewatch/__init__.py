"""tidewatch: event-time analytics on sensor telemetry and shop clickstreams, on Spark.

The package is organised by what each layer does:

* ``sources``   - declared schemas, table readers, cleaning and JSON event decoding.
* ``functions`` - column expressions shared by the jobs (unit conversion, id splitting, ...).
* ``operators`` - reusable DataFrame operators: bucketed running aggregates, as-of lookups,
  validity intervals, tumbling and early-firing windows, keyed upserts.
* ``plans``     - the end-to-end batch jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming forms of the jobs, with checkpointed state.

Every job reads a *tables folder*: a directory holding one Parquet dataset per table name
(``readings.parquet``, ``smoke_levels.parquet``, ``switches.parquet``, ``triples.parquet``,
``topic_records.parquet``).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
