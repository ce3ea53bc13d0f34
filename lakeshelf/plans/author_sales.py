"""From JSON order files and the books change feed to one table of sales per author."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.books import BOOKS_AFTER_CDC_SQL, books_cdc
from lakeshelf.plans.order_upserts import LAST_JSON_ORDERS_SQL, UpsertedOrders
from lakeshelf.plans.orders import order_lines
from lakeshelf.sources import tables


def sales_by_author(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Number of books per author (NULL is one), and copies and revenue of their order lines.

    Lines are summed per book first, so the join moves one row per book.  Lines
    of books that are not in ``books`` count for nobody.
    """
    sold = order_lines(orders).groupBy("book_id").agg(F.sum("quantity").alias("copies"), F.sum("subtotal").alias("revenue"))
    return (books.select("book_id", "author").join(sold, "book_id", "left")
            .groupBy("author").agg(F.count(F.lit(1)).alias("books"), F.sum("copies").alias("copies"), F.sum("revenue").alias("revenue")))


@dataclass
class AuthorSales:
    """The orders, books and sales tables, refreshed together."""

    orders: UpsertedOrders

    @classmethod
    def create(cls, spark: SparkSession, work_dir: str) -> "AuthorSales":
        return cls(UpsertedOrders.create(spark, work_dir))

    def table(self, name: str) -> str:
        return f"{self.orders.database}.{name}"

    def refresh(self, json_dir: str, catalog: DataFrame, changes: DataFrame, timeout_s: float | None = None) -> DataFrame:
        """Take up new order files, rebuild the books from the change feed, then replace the sales table."""
        spark = self.orders.spark
        orders = self.orders.refresh(json_dir, timeout_s)
        tables.replace_table(books_cdc(catalog, changes), self.table("books"))
        tables.replace_table(sales_by_author(orders, spark.table(self.table("books"))), self.table("author_sales"))
        return spark.table(self.table("author_sales"))


# Expected result as SQL (DuckDB dialect, input tables as views by name).

AUTHOR_SALES_SQL = f"""
WITH sold AS (
  SELECT b.book_id, sum(b.quantity) AS copies, sum(b.subtotal) AS revenue
  FROM (SELECT unnest(books) AS b FROM ({LAST_JSON_ORDERS_SQL})) GROUP BY 1)
SELECT author, count(*) AS books, CAST(sum(copies) AS BIGINT) AS copies, CAST(sum(revenue) AS BIGINT) AS revenue
FROM ({BOOKS_AFTER_CDC_SQL}) b LEFT JOIN sold s ON b.book_id = s.book_id GROUP BY author
"""
