"""lakeshelf: bookstore lakehouse ETL on stock Apache Spark and Parquet.

The package loads order, customer and book data into tables and views,
reshapes nested and JSON data, updates, deletes and merges rows, checks data
quality, keeps numbered table versions, compacts and clusters files, and runs
incremental bronze, silver and gold pipelines with Structured Streaming.

Sub-packages:

* ``functions``  -- column expressions (JSON paths, nested arrays, e-mail
  classification, UTC day arithmetic).
* ``operators``  -- DataFrame-to-DataFrame building blocks (lookups,
  aggregations, quality checks, row mutations).
* ``sources``    -- readers and writers for CSV, JSON lines and catalog tables.
* ``streaming``  -- incremental file ingestion and running aggregates.
* ``plans``      -- whole jobs: batch reports, versioned tables, file layout,
  and the multi-hop and declared pipelines.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
