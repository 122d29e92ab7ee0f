"""End-to-end batch jobs, each a function of ``(spark, tables_dir)``, with the DuckDB reference
SQL of each job beside it (``<job>.sql``) as an independent statement of its result."""
