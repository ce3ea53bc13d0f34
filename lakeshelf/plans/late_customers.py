"""Orders that wait for their customer: kept aside until the customer is known, then moved to the silver table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.customers import profile_names
from lakeshelf.plans.multi_hop import SILVER_DDL, SILVER_ORDERS_SQL, enrich_orders
from lakeshelf.session import create_work_database, unique_name
from lakeshelf.sources import tables
from lakeshelf.streaming.ingest import file_stream, remembered_schema
from lakeshelf.streaming.runner import run_until_done, write_batch

_ORDER_DDL = ("order_id STRING, quantity BIGINT, customer_id STRING, order_timestamp BIGINT, "
              "books ARRAY<STRUCT<book_id: STRING, quantity: BIGINT, subtotal: BIGINT>>")


@dataclass
class PatientOrders:
    """Tables and checkpoint of the job.

    ``parked`` holds every order whose customer was unknown when it came.  When
    customers turn up, ``arrivals`` first notes who they are and which batches of
    theirs move; their orders are then appended to ``silver``.  ``waiting``, a
    stored view, shows the parked orders that no arrival covers.  No order is ever
    rewritten, and a move that was cut short is finished from its note.

    In ``silver``, batches of arriving orders count from 0 and moves from -1 down.
    """

    spark: SparkSession
    work_dir: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, work_dir: str) -> "PatientOrders":
        job = cls(spark, work_dir, create_work_database(spark, work_dir, "late_customers"))
        for table, columns in ((job.silver, SILVER_DDL), (job.parked, f"{_ORDER_DDL}, batch_id BIGINT"),
                               (job.arrivals, "customer_id STRING, f_name STRING, l_name STRING, first_batch BIGINT, last_batch BIGINT, batch_id BIGINT")):
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (batch_id)")
        tables.stored_view(spark, job.waiting, f"SELECT p.* FROM {job.parked} p LEFT ANTI JOIN {job.arrivals} a "
                                               "ON p.customer_id = a.customer_id AND p.batch_id BETWEEN a.first_batch AND a.last_batch")
        return job

    @property
    def silver(self) -> str:
        return f"{self.database}.orders_silver"

    @property
    def parked(self) -> str:
        return f"{self.database}.orders_parked"

    @property
    def arrivals(self) -> str:
        return f"{self.database}.customer_arrivals"

    @property
    def waiting(self) -> str:
        return f"{self.database}.orders_waiting"

    def _batches(self, table: str) -> set[int]:
        return {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def take_orders(self, orders_dir: str, customers: DataFrame, timeout_s: float | None = None) -> None:
        """Stream new order files into ``silver``, or into ``parked`` if their customer is unknown."""
        def write(batch: DataFrame, batch_id: int) -> None:
            write_batch(enrich_orders(batch, customers), self.silver, batch_id)
            unknown = batch.where("quantity > 0").join(customers.select("customer_id"), "customer_id", "left_anti")
            write_batch(unknown.select("order_id", "quantity", "customer_id", "order_timestamp", "books"), self.parked, batch_id)

        schema = remembered_schema(self.spark, orders_dir, f"{self.work_dir}/checkpoints/orders_schema.json")
        run_until_done(file_stream(self.spark, orders_dir, schema).writeStream.option("checkpointLocation", f"{self.work_dir}/checkpoints/orders")
                       .foreachBatch(write).trigger(availableNow=True).start(), timeout_s)

    def _finish_moves(self) -> None:
        """Append the orders of every noted arrival that ``silver`` does not hold yet."""
        for move in sorted(self._batches(self.arrivals) - {-batch for batch in self._batches(self.silver)}):
            arrived = self.spark.table(self.arrivals).where(F.col("batch_id") == move).drop("batch_id")
            orders = self.spark.table(self.parked).join(arrived, "customer_id").where("batch_id BETWEEN first_batch AND last_batch")
            write_batch(orders.selectExpr("order_id", "quantity", "customer_id", "f_name", "l_name", "timestamp_seconds(order_timestamp) AS order_timestamp", "books"),
                        self.silver, -move)

    def welcome_customers(self, customers: DataFrame) -> None:
        """Move the waiting orders of customers who are known by now."""
        self._finish_moves()
        parked = self._batches(self.parked)
        if parked:
            # A customer who left and came back has only the orders since then moved.
            expected = self.spark.table(self.waiting).groupBy("customer_id").agg(F.min("batch_id").alias("first_batch"))
            arrived = (profile_names(customers).join(expected, "customer_id")
                       .select("customer_id", "f_name", "l_name", "first_batch", F.lit(max(parked)).cast("bigint").alias("last_batch")))
            # Written apart first, since the waiting orders are read through the table of arrivals.
            noted = f"{self.work_dir}/arrivals/{unique_name('customers')}"
            arrived.write.parquet(noted)
            write_batch(self.spark.read.parquet(noted), self.arrivals, max(self._batches(self.arrivals), default=0) + 1)
            self._finish_moves()

    def refresh(self, orders_dir: str, customers: DataFrame, timeout_s: float | None = None) -> DataFrame:
        """Take up new orders and customers; return all orders with names, those still ``waiting`` without."""
        self.take_orders(orders_dir, customers, timeout_s)
        self.welcome_customers(customers)
        silver = self.spark.table(self.silver).drop("batch_id").withColumn("waiting", F.lit(False))
        waiting = self.spark.table(self.waiting).selectExpr(
            "order_id", "quantity", "customer_id", "string(NULL) AS f_name", "string(NULL) AS l_name",
            "timestamp_seconds(order_timestamp) AS order_timestamp", "books", "true AS waiting")
        return silver.union(waiting)


# Expected result as SQL (DuckDB dialect, input tables as views by name).

ORDERS_WITH_WAITING_SQL = f"""
SELECT *, false AS waiting FROM ({SILVER_ORDERS_SQL})
UNION ALL
SELECT order_id, quantity, customer_id, NULL, NULL, make_timestamp(order_timestamp * 1000000), books, true
FROM book_orders o WHERE quantity > 0 AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
"""
