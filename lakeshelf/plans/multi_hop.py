"""Multi-hop pipeline: order files -> bronze -> silver -> gold (books per customer per day).

* Bronze appends every arriving order file once, stamped with its arrival
  time and source file.
* Silver streams bronze, joins the customer lookup (names from the profile
  JSON), converts epoch seconds to timestamps and keeps positive quantities.
  The join runs inside ``foreachBatch`` as a batch query, so adaptive
  execution picks broadcast or shuffle per batch and splits a hot customer;
  each batch is published once into its own ``batch_id`` partition.
* Gold stores the books per customer and UTC day of each batch of new silver
  rows, and replaces the gold table with the totals of all batches.  The sums
  lie in a table and not in executor memory, which nearly one sum per order
  would fill.  There is no watermark: a late order adds to its own day.

Each layer has its own checkpoint and runs with ``availableNow``, so a run
processes what has arrived and stops, and a rerun processes only new data.
The same transforms (``enrich_orders``, ``daily_books``) give the batch
answer over a whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf import functions as fx
from lakeshelf.operators.lookup import lookup_join
from lakeshelf.plans.customers import profile_names
from lakeshelf.session import FileSystem, create_work_database
from lakeshelf.sources import tables
from lakeshelf.streaming.ingest import append_stream, file_stream, remembered_schema, stamp_arrival
from lakeshelf.streaming.runner import append_each_batch_once, replace_table_each_batch, run_until_done, write_batch

SILVER_DDL = ("order_id STRING, quantity BIGINT, customer_id STRING, f_name STRING, l_name STRING, "
              "order_timestamp TIMESTAMP, books ARRAY<STRUCT<book_id: STRING, quantity: BIGINT, subtotal: BIGINT>>, "
              "batch_id BIGINT")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GOLD_DDL = "customer_id STRING, f_name STRING, l_name STRING, order_date TIMESTAMP, books_count BIGINT"


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver rows: orders joined to customers on exactly equal id, with positive quantity."""
    names = profile_names(customers)
    joined = lookup_join(orders.where(F.col("quantity") > 0), names, "customer_id", "inner")
    return joined.select("order_id", "quantity", "customer_id", "f_name", "l_name",
                         fx.epoch_to_timestamp("order_timestamp").alias("order_timestamp"), "books")


def daily_books(silver: DataFrame) -> DataFrame:
    """Gold rows: books per (customer, names, UTC day); NULLs form their own groups."""
    return (silver.groupBy("customer_id", "f_name", "l_name",
                           fx.utc_midnight("order_timestamp").alias("order_date"))
            .agg(F.sum("quantity").alias("books_count")))


@dataclass
class MultiHop:
    """Table names and checkpoint folders of one multi-hop pipeline."""

    spark: SparkSession
    work_dir: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, work_dir: str) -> "MultiHop":
        return cls(spark, work_dir, create_work_database(spark, work_dir, "multi_hop"))

    @property
    def bronze(self) -> str:
        return f"{self.database}.orders_bronze"

    @property
    def silver(self) -> str:
        return f"{self.database}.orders_silver"

    @property
    def gold(self) -> str:
        return f"{self.database}.daily_customer_books"

    @property
    def daily_sums(self) -> str:
        return f"{self.database}.daily_customer_sums"

    def checkpoint(self, layer: str) -> str:
        return f"{self.work_dir}/checkpoints/{layer}"

    def run_bronze(self, orders_dir: str, timeout_s: float | None = None) -> None:
        schema = remembered_schema(self.spark, orders_dir, f"{self.work_dir}/checkpoints/orders_schema.json")
        stream = stamp_arrival(file_stream(self.spark, orders_dir, schema))
        run_until_done(append_stream(stream, self.bronze, self.checkpoint("bronze")), timeout_s)

    def run_silver(self, customers: DataFrame, timeout_s: float | None = None) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.silver} ({SILVER_DDL}) USING parquet "
                       "PARTITIONED BY (batch_id)")
        bronze = self.spark.readStream.table(self.bronze)
        writer = append_each_batch_once(self.spark, self.silver, lambda batch, _: enrich_orders(batch, customers),
                                        self._silver_markers)
        query = (bronze.writeStream.option("checkpointLocation", self.checkpoint("silver"))
                 .foreachBatch(writer).trigger(availableNow=True).start())
        run_until_done(query, timeout_s)

    def silver_rows(self) -> DataFrame:
        """The silver table without its batch partition column."""
        self.spark.catalog.refreshTable(self.silver)
        return self.spark.table(self.silver).drop("batch_id")

    def _refuse_unfinished_silver(self) -> None:
        """Raise while a silver batch was written but not marked as published.

        The next silver run writes that batch again; rows read from the first
        attempt would count twice.
        """
        published = {int(name) for name in FileSystem(self.spark, self.work_dir).list_names(self._silver_markers)}
        written = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.silver}").collect()}
        if written - published:
            raise RuntimeError(f"silver batches {sorted(written - published)} are unfinished; run the silver layer first")

    @property
    def _silver_markers(self) -> str:
        return f"{self.work_dir}/checkpoints/silver-published"

    def _add_to_gold(self, silver: DataFrame, batch_id: int) -> None:
        """Store the sums of one batch of silver rows, then replace the gold table with the totals of all batches.

        A batch that is run again after a failure replaces its own sums.
        """
        write_batch(daily_books(silver), self.daily_sums, batch_id)
        self.spark.catalog.refreshTable(self.daily_sums)
        totals = self.spark.table(self.daily_sums).drop("batch_id")
        if batch_id > 0:  # the first batch has one row per group already
            totals = (totals.groupBy("customer_id", "f_name", "l_name", "order_date")
                      .agg(F.sum("books_count").alias("books_count")))
        totals.write.insertInto(self.gold, overwrite=True)

    def run_gold(self, timeout_s: float | None = None, state_partitions: int | None = None,
                 rocksdb_state: bool = False) -> None:
        """Add new silver rows to the stored sums and replace the gold table.

        For a new checkpoint, ``state_partitions`` or ``rocksdb_state`` keep
        running sums in streaming state instead: ``state_partitions`` chooses the
        partition count (size it for the state customers x days will reach) and
        ``rocksdb_state`` keeps the state in RocksDB on local disk instead of
        executor memory, without changing the session's settings for other work.
        Both are ignored once the checkpoint exists; it goes on as it began.
        """
        self._refuse_unfinished_silver()
        tables.create_declared_table(self.spark, self.gold, GOLD_DDL)
        fs, checkpoint = FileSystem(self.spark, self.work_dir), self.checkpoint("gold")
        fresh = not fs.exists(f"{checkpoint}/offsets")
        silver = self.spark.readStream.table(self.silver)
        if not (fs.exists(f"{checkpoint}/state") or fresh and (state_partitions or rocksdb_state)):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.daily_sums} ({GOLD_DDL}, batch_id BIGINT) USING parquet "
                           "PARTITIONED BY (batch_id)")
            run_until_done(silver.writeStream.option("checkpointLocation", checkpoint)
                           .foreachBatch(self._add_to_gold).trigger(availableNow=True).start(), timeout_s)
            return
        writer = (daily_books(silver).writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(replace_table_each_batch(self.spark, self.gold))
                  .trigger(availableNow=True))
        settings = {}
        if fresh and state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        if fresh and rocksdb_state:
            settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        previous = {k: self.spark.conf.get(k, None) for k in settings}
        for k, v in settings.items():
            self.spark.conf.set(k, v)
        try:
            query = writer.start()
        finally:
            for k, v in previous.items():
                if v is None:
                    self.spark.conf.unset(k)
                else:
                    self.spark.conf.set(k, v)
        run_until_done(query, timeout_s)

    def refresh(self, orders_dir: str, customers: DataFrame, timeout_s: float | None = None) -> DataFrame:
        """Run bronze, silver and gold over whatever has arrived; return the gold table."""
        self.run_bronze(orders_dir, timeout_s)
        self.run_silver(customers, timeout_s)
        self.run_gold(timeout_s)
        self.spark.catalog.refreshTable(self.gold)
        return self.spark.table(self.gold)


# Expected results as SQL (DuckDB dialect, input tables as views by name).

def _profile_text(path: str) -> str:
    return f"CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '{path}') END"


SILVER_ORDERS_SQL = f"""
SELECT o.order_id, o.quantity, o.customer_id, {_profile_text('$.first_name')} AS f_name,
       {_profile_text('$.last_name')} AS l_name, make_timestamp(o.order_timestamp * 1000000) AS order_timestamp,
       o.books
FROM book_orders o JOIN customer_feed c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
"""

DAILY_CUSTOMER_BOOKS_SQL = f"""
SELECT customer_id, f_name, l_name,
       make_timestamp(CAST(floor(epoch_us(order_timestamp) / 86400000000) AS BIGINT) * 86400000000) AS order_date,
       CAST(sum(quantity) AS BIGINT) AS books_count
FROM ({SILVER_ORDERS_SQL}) GROUP BY 1, 2, 3, 4
"""
