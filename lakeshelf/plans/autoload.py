"""Incremental loading of new files into an updates table, with a load history.

The schema is inferred once from the first files and remembered beside the
checkpoint; each run loads only files not loaded before and appends one
history row per micro-batch with the rows it added.  A run that stops between
both leaves rows without history; the next run records them first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import FileSystem

from lakeshelf.streaming.ingest import append_stream, file_stream, remembered_schema
from lakeshelf.streaming.runner import batch_rows, run_until_done

HISTORY_DDL = "batch_id BIGINT, loaded_at STRING, rows_added BIGINT"


def autoload(spark: SparkSession, source_dir: str, table: str, state_dir: str, fmt: str = "parquet",
             timeout_s: float | None = None) -> list[tuple[int, int, str]]:
    """Load files that arrived since the last run into ``table``; returns the new batches."""
    _record_missing(spark, table, state_dir)
    schema = remembered_schema(spark, source_dir, f"{state_dir}/schema.json", fmt)
    query = append_stream(file_stream(spark, source_dir, schema, fmt), table, f"{state_dir}/checkpoint")
    run_until_done(query, timeout_s)
    batches = [b for b in batch_rows(query) if b[1] > 0]
    if batches:
        (spark.createDataFrame([(b, ts, n) for b, n, ts in batches], HISTORY_DDL)
         .write.mode("append").parquet(f"{state_dir}/history"))
    return batches


def _record_missing(spark: SparkSession, table: str, state_dir: str) -> None:
    """Add a history row for rows that a run loaded but stopped before recording."""
    if not spark.catalog.tableExists(table):
        return
    spark.catalog.refreshTable(table)
    known = FileSystem(spark, state_dir).exists(f"{state_dir}/history")
    last, recorded = load_history(spark, state_dir).agg(F.max("batch_id"), F.sum("rows_added")).first() if known else (None, None)
    missing = spark.table(table).count() - (recorded or 0)
    if missing > 0:
        now = datetime.now(timezone.utc).isoformat(timespec="milliseconds").replace("+00:00", "Z")
        (spark.createDataFrame([(0 if last is None else last + 1, now, missing)], HISTORY_DDL)
         .write.mode("append").parquet(f"{state_dir}/history"))


def load_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per load batch: batch id, when it ran, rows added."""
    return spark.read.schema(HISTORY_DDL).parquet(f"{state_dir}/history")
