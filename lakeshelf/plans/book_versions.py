"""Every version a book had, and sales compared with the list price of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf import functions as fx
from lakeshelf.operators.aggregates import next_in_group
from lakeshelf.operators.lookup import as_of_join
from lakeshelf.operators.mutations import latest_change_per_key
from lakeshelf.plans.books import catalog
from lakeshelf.plans.orders import order_lines, orders
from lakeshelf.session import create_work_database, new_work_dir, read_input
from lakeshelf.sources import tables

VALUES = ["title", "author", "category", "price"]
#: Of changes at the same time the greatest counts, a deletion before all others.
TIE_BREAKERS = ["deleted", "price", "title", "author", "category"]


def book_versions(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Each book's versions with the time from which and up to which they were valid.

    A row of ``books`` is valid from the beginning (NULL) to the book's first
    change; every change starts a version, or just ends one if it is a deletion.
    The last version has no end (NULL).  Changes without a book id are ignored,
    repeated ones count once, and their order in the feed does not matter.
    """
    feed = changes.where("book_id IS NOT NULL").withColumn("deleted", F.upper("row_status") == "DELETE")
    moment = F.struct("book_id", "row_time")
    started = (latest_change_per_key(feed.withColumn("moment", moment), "moment", [F.col(c) for c in TIE_BREAKERS], ["deleted", *VALUES])
               .select("moment.book_id", *VALUES, F.col("moment.row_time").alias("valid_from"), "deleted"))
    first = books.select("book_id", *VALUES, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("deleted"))
    return (next_in_group(first.unionByName(started), "book_id", "valid_from", "valid_to")
            .where("NOT deleted").select("book_id", *VALUES, "valid_from", "valid_to"))


def books_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every book with its time of validity, written as a table."""
    name = f"{create_work_database(spark, new_work_dir(spark, 'books-history'))}.books_history"
    tables.create_table_as(book_versions(catalog(spark, data_dir), read_input(spark, data_dir, "book_changes")), name)
    return spark.table(name)


def sales_by_list_price(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Copies, revenue and value at list price per book and month, over the lines that have all three.

    Orders have whole seconds, so bounds between two seconds are rounded up.
    """
    seconds = lambda bound: F.ceil(F.unix_micros(bound) / 1_000_000)
    prices = versions.select("book_id", F.col("price").alias("list_price"), seconds("valid_from").alias("from"), seconds("valid_to").alias("to"))
    priced = F.col("quantity").isNotNull() & F.col("subtotal").isNotNull() & F.col("list_price").isNotNull()
    over_priced = lambda value: F.sum(F.when(priced, value))
    return (as_of_join(lines, prices, "book_id", "order_timestamp", "from", "to")
            .groupBy("book_id", fx.month_start(fx.utc_day("order_timestamp")).alias("month"))
            .agg(over_priced(F.col("quantity")).alias("copies"), over_priced(F.col("subtotal")).alias("revenue"),
                 over_priced(F.col("quantity") * F.col("list_price")).alias("list_value"), F.count_if(~priced).alias("unpriced_lines")))


def sales_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each book brought in per month, beside its list price at the time of each order."""
    return sales_by_list_price(order_lines(orders(spark, data_dir), "order_timestamp"), books_history(spark, data_dir))


# Expected results as SQL (DuckDB dialect, input tables as views by name).

BOOKS_HISTORY_SQL = """
WITH feed AS (
  SELECT *, upper(row_status) = 'DELETE' AS deleted FROM book_changes WHERE book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id, row_time ORDER BY upper(row_status) = 'DELETE' DESC, price DESC NULLS LAST,
          title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST) = 1),
moments AS (
  SELECT book_id, title, author, category, price, CAST(NULL AS TIMESTAMP) AS valid_from, false AS deleted FROM book_catalog
  UNION ALL SELECT book_id, title, author, category, price, CAST(row_time AS TIMESTAMP), deleted FROM feed),
ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY book_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM moments)
SELECT book_id, title, author, category, price, valid_from, valid_to FROM ended WHERE NOT deleted
"""

SALES_AT_LIST_PRICE_SQL = f"""
WITH lines AS (
  SELECT b.book_id, b.quantity, b.subtotal, order_timestamp FROM (SELECT order_timestamp, unnest(books) AS b FROM book_orders)),
priced AS (
  SELECT l.*, v.price, l.quantity IS NOT NULL AND l.subtotal IS NOT NULL AND v.price IS NOT NULL AS counts
  FROM lines l LEFT JOIN ({BOOKS_HISTORY_SQL}) v ON l.book_id = v.book_id AND l.order_timestamp IS NOT NULL
   AND (v.valid_from IS NULL OR epoch_us(v.valid_from) <= l.order_timestamp * 1000000)
   AND (v.valid_to IS NULL OR l.order_timestamp * 1000000 < epoch_us(v.valid_to)))
SELECT book_id, CAST(date_trunc('month', make_timestamp(order_timestamp * 1000000)) AS DATE) AS month,
       CAST(sum(quantity) FILTER (WHERE counts) AS BIGINT) AS copies, CAST(sum(subtotal) FILTER (WHERE counts) AS BIGINT) AS revenue,
       sum(quantity * price) FILTER (WHERE counts) AS list_value, count(*) FILTER (WHERE NOT counts) AS unpriced_lines
FROM priced GROUP BY 1, 2
"""
