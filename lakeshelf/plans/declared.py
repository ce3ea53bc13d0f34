"""Declared pipeline: raw orders -> cleaned orders -> daily books for one country.

Four tables refreshed in dependency order from one entry point:

* ``orders_raw``: a stream of the order files with a declared four-column schema;
* ``customers``: replaced whole from the customer JSON export;
* ``orders_cleaned``: raw orders left-joined to customers with names and
  country, dropping (and counting) rows that break ``order_id IS NOT NULL``;
* the gold table: refreshed whole from the cleaned table, for one country.

Unlike the multi-hop flagship, unknown customers and zero quantities are
kept in the cleaned table, and rows without an order id are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshelf import functions as fx
from lakeshelf.operators.lookup import lookup_join
from lakeshelf.operators.quality import expect_or_drop
from lakeshelf.plans.customers import profile_names
from lakeshelf.schemas import ORDERS_RAW_DDL
from lakeshelf.session import create_work_database, read_input
from lakeshelf.sources import tables
from lakeshelf.streaming.ingest import append_stream, file_stream
from lakeshelf.streaming.runner import append_each_batch_once, run_until_done

RAW_COMMENT = "the raw books order, ingested from orders-raw"
CUSTOMERS_COMMENT = "customers lookup table, ingested from customers-json"
CLEANED_COMMENT = "cleaned books with valid order_id"
GOLD_COMMENT = "daily number of books per customer in china"
VALID_ORDER_RULE = "valid_order_number"
CLEANED_DDL = ("order_id STRING, quantity BIGINT, customer_id STRING, f_name STRING, l_name STRING, "
               "order_timestamp TIMESTAMP, country STRING, batch_id BIGINT")


def clean_orders(raw: DataFrame, customers: DataFrame, rule_observation=None) -> DataFrame:
    """Cleaned rows: valid order ids only, left-joined to customer names and country."""
    valid = expect_or_drop(raw, VALID_ORDER_RULE, F.col("order_id").isNotNull(),
                           rule_observation if rule_observation is not None else VALID_ORDER_RULE)
    joined = lookup_join(valid, profile_names(customers, with_country=True), "customer_id", "left")
    return joined.select("order_id", "quantity", "customer_id", "f_name", "l_name",
                         fx.epoch_to_timestamp("order_timestamp").alias("order_timestamp"), "country")


def daily_books_by_country(cleaned: DataFrame) -> DataFrame:
    """Books per (country, customer, names, UTC day); NULL values form their own groups."""
    return (cleaned.groupBy("country", "customer_id", "f_name", "l_name",
                            fx.utc_midnight("order_timestamp").alias("order_date"))
            .agg(F.sum("quantity").alias("books_count")))


def daily_books_for_country(cleaned: DataFrame, country: str) -> DataFrame:
    """Books per customer and UTC day for one country (exact, case-sensitive match).

    The country filter runs before the aggregation, so only that country's
    rows are shuffled.
    """
    return (daily_books_by_country(cleaned.where(F.col("country") == F.lit(country)))
            .drop("country"))


def all_country_daily_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily books per customer for every country at once, of orders with an id.

    Orders are summed per customer and day before names and countries are
    looked up, so the join moves one row per customer and day.  Equal entries of
    one customer are counted first: each joined row is then a row of the result,
    and no task has to group the wide rows again.
    """
    orders = read_input(spark, data_dir, "book_orders").where("order_id IS NOT NULL")
    day = fx.utc_midnight_of_epoch("order_timestamp").alias("order_date")
    days = orders.groupBy("customer_id", day).agg(F.sum("quantity").alias("quantity"))
    names = profile_names(read_input(spark, data_dir, "customer_feed"), with_country=True)
    entries = names.groupBy(*names.columns).agg(F.count(F.lit(1)).alias("entries"))
    books = F.col("quantity") * F.coalesce("entries", F.lit(1))
    return (lookup_join(days, entries, "customer_id", "left")
            .select("country", "customer_id", "f_name", "l_name", "order_date", books.alias("books_count")))


@dataclass
class DeclaredPipeline:
    """Tables and checkpoints of one declared pipeline."""

    spark: SparkSession
    work_dir: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, work_dir: str) -> "DeclaredPipeline":
        return cls(spark, work_dir, create_work_database(spark, work_dir, "declared"))

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def run_raw(self, orders_dir: str, timeout_s: float | None = None) -> None:
        """Stream the order files (declared schema) into ``orders_raw``."""
        name = self.table("orders_raw")
        tables.create_declared_table(self.spark, name, ORDERS_RAW_DDL, comment=RAW_COMMENT)
        stream = file_stream(self.spark, orders_dir, ORDERS_RAW_DDL)
        run_until_done(append_stream(stream, name, f"{self.work_dir}/checkpoints/raw"), timeout_s)

    def refresh_customers(self, customers_json_dir: str) -> DataFrame:
        """Replace ``customers`` whole from the JSON export (schema inferred)."""
        name = self.table("customers")
        tables.replace_table(self.spark.read.json(customers_json_dir), name, comment=CUSTOMERS_COMMENT)
        return self.spark.table(name)

    def run_cleaned(self, timeout_s: float | None = None) -> None:
        """Stream raw orders into ``orders_cleaned``, counting the rule's drops per batch.

        Each micro-batch is cleaned as a batch query (so the customer join
        gets adaptive execution) and published once; the rule's counts go to
        ``<work_dir>/expectations``, one partition per batch.
        """
        name = self.table("orders_cleaned")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CLEANED_DDL}) USING parquet "
                       f"PARTITIONED BY (batch_id) COMMENT '{CLEANED_COMMENT}'")
        customers = self.spark.table(self.table("customers"))
        observations: dict[int, Observation] = {}

        def transform(batch: DataFrame, batch_id: int) -> DataFrame:
            observations[batch_id] = Observation(VALID_ORDER_RULE)
            return clean_orders(batch, customers, observations[batch_id])

        def log_counts(batch_id: int) -> None:
            m = observations.pop(batch_id).get
            (self.spark.createDataFrame([(VALID_ORDER_RULE, m[f"{VALID_ORDER_RULE}_rows"],
                                          m[f"{VALID_ORDER_RULE}_dropped"] or 0, batch_id)],
                                        "rule STRING, rows BIGINT, dropped BIGINT, batch_id BIGINT")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{self.work_dir}/expectations"))

        write = append_each_batch_once(self.spark, name, transform,
                                       f"{self.work_dir}/checkpoints/cleaned-published", log_counts)
        raw = self.spark.readStream.table(self.table("orders_raw"))
        query = (raw.writeStream.option("checkpointLocation", f"{self.work_dir}/checkpoints/cleaned")
                 .foreachBatch(write).trigger(availableNow=True).start())
        run_until_done(query, timeout_s)

    def cleaned_rows(self) -> DataFrame:
        """The cleaned table without its batch partition column."""
        self.spark.catalog.refreshTable(self.table("orders_cleaned"))
        return self.spark.table(self.table("orders_cleaned")).drop("batch_id")

    def refresh_gold(self, country: str = "China") -> DataFrame:
        """Replace the gold table whole from the cleaned table."""
        name = self.table("daily_customer_books")
        rows = daily_books_for_country(self.cleaned_rows(), country)
        tables.replace_table(rows, name, comment=GOLD_COMMENT)
        return self.spark.table(name)

    def refresh(self, orders_dir: str, customers_json_dir: str, country: str = "China",
                timeout_s: float | None = None) -> DataFrame:
        """Refresh all four tables in dependency order; return the gold table."""
        self.run_raw(orders_dir, timeout_s)
        self.refresh_customers(customers_json_dir)
        self.run_cleaned(timeout_s)
        return self.refresh_gold(country)


# Expected results as SQL (DuckDB dialect, input tables as views by name).

def _profile_text(path: str) -> str:
    return f"CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '{path}') END"


CLEANED_ORDERS_SQL = f"""
SELECT o.order_id, o.quantity, o.customer_id, {_profile_text('$.first_name')} AS f_name,
       {_profile_text('$.last_name')} AS l_name, make_timestamp(o.order_timestamp * 1000000) AS order_timestamp,
       {_profile_text('$.address.country')} AS country
FROM book_orders o LEFT JOIN customer_feed c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL
"""

ALL_COUNTRY_DAILY_BOOKS_SQL = f"""
SELECT country, customer_id, f_name, l_name,
       make_timestamp(CAST(floor(epoch_us(order_timestamp) / 86400000000) AS BIGINT) * 86400000000) AS order_date,
       CAST(sum(quantity) AS BIGINT) AS books_count
FROM ({CLEANED_ORDERS_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

COUNTRY_DAILY_BOOKS_SQL = f"""
SELECT customer_id, f_name, l_name, order_date, books_count
FROM ({ALL_COUNTRY_DAILY_BOOKS_SQL}) WHERE country = 'China'
"""
