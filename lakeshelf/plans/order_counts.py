"""Running count of orders per customer over an append-only orders table.

The count is a streaming aggregation in complete mode: state holds one
partial count per customer, and each trigger replaces the result table with
the whole current answer.  Rows appended to the source later are added to
the counts; a rerun with ``availableNow`` reads only rows added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.session import unique_name
from lakeshelf.sources import tables
from lakeshelf.streaming.runner import replace_table_each_batch

COUNTS_DDL = "customer_id STRING, count_of_orders BIGINT"
COUNTS_QUERY = "SELECT customer_id, count(order_id) AS count_of_orders FROM {source} GROUP BY customer_id"


def start_order_counts(spark: SparkSession, source_table: str, result_table: str, checkpoint: str,
                       processing_time: str | None = "4 seconds") -> StreamingQuery:
    """Start the running count; ``processing_time=None`` processes the backlog and stops.

    The stream is named as a session view and counted in SQL; a query over a
    streaming view is itself a stream.
    """
    tables.create_declared_table(spark, result_table, COUNTS_DDL)
    view = unique_name("orders_stream")
    spark.readStream.table(source_table).createOrReplaceTempView(view)
    counts = spark.sql(COUNTS_QUERY.format(source=view))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace_table_each_batch(spark, result_table)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, result_table: str) -> DataFrame:
    spark.catalog.refreshTable(result_table)
    return spark.table(result_table)
