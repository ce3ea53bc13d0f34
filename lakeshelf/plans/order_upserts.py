"""An orders table fed by JSON files, in which an order sent again replaces its earlier copy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.json_orders import JSON_GOOD_ORDERS_SQL, LINE_KEYS, split_lines
from lakeshelf.schemas import ORDERS
from lakeshelf.session import create_work_database
from lakeshelf.sources import json_lines, tables
from lakeshelf.streaming.runner import run_until_done, write_batch

COLUMNS = LINE_KEYS + ORDERS.fieldNames()
_LINE_DDL = "file_name STRING, line_no BIGINT"
_ORDER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields)

#: The last copy of each order in ``{rows}``; orders without an id match nothing and stay.
LAST_COPIES = f"""
SELECT last.* FROM (
  SELECT max(struct({', '.join(COLUMNS)})) AS last FROM {{rows}} WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL
SELECT {', '.join(COLUMNS)} FROM {{rows}} WHERE order_id IS NULL
"""


@dataclass
class UpsertedOrders:
    """Tables and checkpoint of the job.

    ``deliveries`` holds the last copy of every order in each batch of files, and
    ``orders``, a stored view, the last copy of all.  A batch thus writes its own
    rows only, however many orders there are, and writes the same partition again
    when it is repeated after a crash.  Deliveries are stored in buckets by order
    id, so reading ``orders`` compares copies without moving rows between tasks.
    """

    spark: SparkSession
    work_dir: str
    database: str
    buckets: int

    @classmethod
    def create(cls, spark: SparkSession, work_dir: str, buckets: int = 16) -> "UpsertedOrders":
        """New tables below ``work_dir``; choose ``buckets`` so that each will hold a few hundred MB."""
        job = cls(spark, work_dir, create_work_database(spark, work_dir, "order_upserts"), buckets)
        spark.sql(f"CREATE TABLE {job.deliveries} ({_LINE_DDL}, {_ORDER_DDL}, batch_id BIGINT) USING parquet "
                  f"PARTITIONED BY (batch_id) CLUSTERED BY (order_id) INTO {buckets} BUCKETS")
        spark.sql(f"CREATE TABLE {job.quarantine} ({_LINE_DDL}, line STRING, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)")
        tables.stored_view(spark, job.orders, LAST_COPIES.format(rows=job.deliveries))
        return job

    @property
    def deliveries(self) -> str:
        return f"{self.database}.order_deliveries"

    @property
    def quarantine(self) -> str:
        return f"{self.database}.order_quarantine"

    @property
    def orders(self) -> str:
        return f"{self.database}.orders"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        placed = json_lines.place_lines(batch).persist()
        try:
            good, bad = split_lines(json_lines.number_lines(placed))
            write_batch(bad, self.quarantine, batch_id)
            last = batch.sparkSession.sql(LAST_COPIES, rows=good)
            # One file per bucket; orders without an id are spread over all tasks.
            spread = F.coalesce("order_id", F.concat_ws(" ", "file_name", "line_no"))
            write_batch(last.repartition(self.buckets, spread), self.deliveries, batch_id)
        finally:
            placed.unpersist()

    def refresh(self, json_dir: str, timeout_s: float | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
        """Take up the files that arrived since the last call; return the orders."""
        lines = json_lines.read_line_files(self.spark, json_dir, stream=True, max_files_per_trigger=max_files_per_trigger)
        query = (lines.writeStream.option("checkpointLocation", f"{self.work_dir}/checkpoints/orders")
                 .foreachBatch(self._write).trigger(availableNow=True).start())
        run_until_done(query, timeout_s)
        for table in (self.deliveries, self.quarantine):
            self.spark.catalog.refreshTable(table)
        return self.spark.table(self.orders)


# Expected result as SQL (DuckDB dialect, input tables as views by name).

LAST_JSON_ORDERS_SQL = f"""
SELECT * FROM ({JSON_GOOD_ORDERS_SQL})
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
"""
