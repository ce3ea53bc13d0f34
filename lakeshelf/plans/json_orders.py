"""JSON order files: streaming ingestion with quarantine, per-file reports, nested appends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.aggregates import prefix_max_before
from lakeshelf.plans.order_counts import start_order_counts
from lakeshelf.schemas import ORDERS
from lakeshelf.session import create_work_database, new_work_dir, read_input
from lakeshelf.sources import json_lines, tables
from lakeshelf.streaming.runner import drain_and_stop, run_until_done

LINE_KEYS = ["file_name", "line_no"]


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good order rows with file and line number, bad lines for quarantine)."""
    classified = json_lines.classify_lines(lines, ORDERS)
    return (json_lines.good_records(classified, ORDERS, LINE_KEYS),
            json_lines.bad_lines(classified, LINE_KEYS))


def rescue_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders with what fits no column in ``rescued``, lines that are no JSON object)."""
    return json_lines.rescue_lines(lines, ORDERS, LINE_KEYS)


def ingest_json_orders(spark: SparkSession, json_dir: str, orders_path: str, quarantine_path: str,
                       checkpoint: str, timeout_s: float | None = None,
                       max_files_per_trigger: int | None = None,
                       split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] = split_lines) -> None:
    """Stream the JSON order files into an orders table and a quarantine table.

    ``split`` tells loaded from quarantined lines: :func:`split_lines` loads only
    lines that fit the schema, :func:`rescue_lines` every JSON object.

    Each micro-batch is split once and written to both tables in
    ``foreachBatch``.  Writes go to a folder per batch id with dynamic
    partition overwrite, so a batch replayed after a failure replaces its own
    output instead of appending it twice.
    """
    lines = json_lines.read_line_files(spark, json_dir, stream=True, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        placed = json_lines.place_lines(batch).persist()
        try:
            good, bad = split(json_lines.number_lines(placed))
            for rows, path in ((good, orders_path), (bad, quarantine_path)):
                (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(path))
        finally:
            placed.unpersist()

    query = (lines.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    run_until_done(query, timeout_s)


def read_batched(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def json_bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON order file: lines read, accepted and quarantined."""
    lines = read_input(spark, data_dir, "order_json_lines")
    classified = json_lines.classify_lines(lines, ORDERS)
    good = F.col("_good").cast("bigint")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(good).alias("good_lines"),
        F.sum(F.lit(1) - good).alias("bad_lines"))


def order_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON order file, in arrival (file name) order: its good orders, how
    many carry a timestamp older than the newest order of all earlier files,
    and by how many whole days the latest of them trails it.

    The measure behind choosing a watermark: with a watermark of ``d`` days,
    orders later than ``d`` would be dropped from streaming aggregates.  The
    newest earlier timestamp is a distributed prefix maximum over per-file
    maxima, so no task sees every file.
    """
    classified = json_lines.classify_lines(read_input(spark, data_dir, "order_json_lines"), ORDERS)
    records = classified.select("file_name", "_good",
                                F.when(F.col("_good"), F.col("_record.order_timestamp")).alias("ts"))
    per_file = records.groupBy("file_name").agg(
        F.max("ts").alias("file_max"), F.sum(F.col("_good").cast("bigint")).alias("orders"))
    prior = prefix_max_before(per_file, "file_name", "file_max", "prior_max")
    late = F.col("ts") < F.col("prior_max")
    late_stats = (records.where(F.col("_good")).join(prior.select("file_name", "prior_max"), "file_name")
                  .groupBy("file_name").agg(
                      F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_orders"),
                      F.max(F.when(late, F.floor((F.col("prior_max") - F.col("ts")) / 86400))).cast("bigint")
                      .alias("max_late_days")))
    return (per_file.join(late_stats, "file_name", "left")
            .select("file_name", "orders", F.coalesce("late_orders", F.lit(0).cast("bigint")).alias("late_orders"),
                    "max_late_days"))


def append_nested_orders(spark: SparkSession, table: str, new_rows: DataFrame) -> None:
    """Append rows to an orders table, cast by position to its nested type.

    Unnamed or differently named struct fields take the table's names.
    A stream reading the table picks the new files up as an append.
    """
    tables.insert_append(new_rows, table)


def orders_nested_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table after appending the good records of the JSON order lines.

    The orders are appended while a stream counts the table's orders per
    customer; it takes them up as they come and is then stopped.
    """
    work = new_work_dir(spark, "orders-append")
    db = create_work_database(spark, work)
    name = f"{db}.orders"
    tables.create_table_as(read_input(spark, data_dir, "book_orders"), name)
    good, _ = split_lines(read_input(spark, data_dir, "order_json_lines"))
    new_rows = good.select(
        "order_id", "order_timestamp", "customer_id", "quantity", "total",
        F.transform("books", lambda x: F.struct(x["book_id"], x["quantity"], x["subtotal"])).alias("books"))
    counts = start_order_counts(spark, name, f"{db}.order_counts", f"{work}/checkpoints/order-counts", "1 second")
    counts.processAllAvailable()
    append_nested_orders(spark, name, new_rows)
    drain_and_stop(counts)
    spark.catalog.refreshTable(name)
    return spark.table(name)


# Expected results as SQL (DuckDB dialect, input tables as views by name).

_INTEGER = "IN ('BIGINT', 'UBIGINT', 'NULL')"

CLASSIFIED_JSON_LINES_SQL = f"""
SELECT file_name, line_no, line,
  CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN (
        coalesce(json_type(line, '$.order_timestamp') {_INTEGER}, true)
    AND coalesce(json_type(line, '$.quantity') {_INTEGER}, true)
    AND coalesce(json_type(line, '$.total') {_INTEGER}, true)
    AND (json_type(line, '$.books') IS NULL OR json_type(line, '$.books') = 'NULL'
         OR (json_type(line, '$.books') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(line, '$.books[*]'), lambda x:
                   json_type(x) = 'NULL' OR (json_type(x) = 'OBJECT'
                     AND coalesce(json_type(x, '$.quantity') {_INTEGER}, true)
                     AND coalesce(json_type(x, '$.subtotal') {_INTEGER}, true)))), true)))
  ) ELSE false END AS good
FROM order_json_lines
"""

JSON_GOOD_ORDERS_SQL = f"""
SELECT file_name, line_no,
       json_extract_string(line, '$.order_id') AS order_id,
       CAST(json_extract_string(line, '$.order_timestamp') AS BIGINT) AS order_timestamp,
       json_extract_string(line, '$.customer_id') AS customer_id,
       CAST(json_extract_string(line, '$.quantity') AS BIGINT) AS quantity,
       CAST(json_extract_string(line, '$.total') AS BIGINT) AS total,
       from_json(json_extract(line, '$.books'),
                 '[{{"book_id":"VARCHAR","quantity":"BIGINT","subtotal":"BIGINT"}}]') AS books
FROM ({CLASSIFIED_JSON_LINES_SQL}) WHERE good
"""

JSON_BAD_LINE_REPORT_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS good_lines,
       CAST(sum(CASE WHEN good THEN 0 ELSE 1 END) AS BIGINT) AS bad_lines
FROM ({CLASSIFIED_JSON_LINES_SQL}) GROUP BY file_name
"""

ORDERS_AFTER_NESTED_APPEND_SQL = f"""
SELECT * FROM book_orders
UNION ALL
SELECT order_id, order_timestamp, customer_id, quantity, total, books FROM ({JSON_GOOD_ORDERS_SQL})
"""

ORDER_ARRIVAL_LATENESS_SQL = f"""
WITH c AS (
  SELECT file_name, good,
         CASE WHEN good THEN CAST(json_extract_string(line, '$.order_timestamp') AS BIGINT) END AS ts
  FROM ({CLASSIFIED_JSON_LINES_SQL})),
f AS (
  SELECT file_name, max(ts) AS file_max, CAST(sum(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS orders
  FROM c GROUP BY file_name),
p AS (
  SELECT *, max(file_max) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM f)
SELECT p.file_name, p.orders,
       CAST(count(*) FILTER (WHERE c.good AND c.ts < p.prior_max) AS BIGINT) AS late_orders,
       CAST(max(CASE WHEN c.good AND c.ts < p.prior_max THEN floor((p.prior_max - c.ts) / 86400) END) AS BIGINT)
         AS max_late_days
FROM p JOIN c ON p.file_name = c.file_name
GROUP BY p.file_name, p.orders
"""
