"""dirkit: a local-services directory as Spark DataFrame jobs.

The package reads a business directory (providers, their services, the
categories and places they serve, users, ratings, ownership claims and login
sessions) plus raw inputs (business-list feeds, a starter catalogue and a log of
change requests), and turns the directory's data work into Spark jobs over
whole tables:

* ``dirkit.sources``   -- declared table schemas, readers for tables, feeds and
  provider documents, JSON and Parquet sinks, schema upgrades.
* ``dirkit.functions`` -- column expressions: name casing, title cleaning,
  search text, price parsing, rating rounding, request validation rules.
* ``dirkit.operators`` -- DataFrame-to-DataFrame operators: listing search and
  ranking, reports, feed ingestion, batch merges of change requests.
* ``dirkit.plans``     -- end-to-end jobs of ``(spark, tables_dir, ...)`` that
  read the stored tables and run one operator chain.
* ``dirkit.streaming`` -- Structured Streaming versions of the jobs that keep
  results current from a request log or landing feed files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
