"""Small input tables built by the tests, written where the jobs expect them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.schemas import BOOKS, CUSTOMERS, ORDERS, STAFF

SCHEMAS = {"book_orders": ORDERS, "customer_feed": CUSTOMERS, "book_catalog": BOOKS, "staff": STAFF}


def line(book_id, quantity, subtotal):
    return {"book_id": book_id, "quantity": quantity, "subtotal": subtotal}


def order(order_id, ts, customer_id, quantity, total, books):
    return (order_id, ts, customer_id, quantity, total, books)


def frame(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def data_dir(spark: SparkSession, **tables: list) -> str:
    """Write each given table as <dir>/<name>.parquet and return the folder."""
    folder = tempfile.mkdtemp(prefix="lakeshelf-data-", dir="/tmp")
    for name, rows in tables.items():
        df = rows if isinstance(rows, DataFrame) else frame(spark, name, rows)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lakeshelf-scratch-", dir="/tmp")
