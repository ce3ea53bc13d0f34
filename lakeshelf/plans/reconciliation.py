"""Accounting for every order between the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf import functions as fx
from lakeshelf.plans.multi_hop import MultiHop

UNKNOWN, NONE_BOUGHT, KEPT = "unknown customer", "no positive quantity", "kept"


class LayersDisagree(AssertionError):
    """Days on which a layer lacks rows or books that the one before it has, or has more."""


def order_outcomes(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows and books of ``bronze`` per UTC day and what became of them.

    Rows are counted per customer, day and kind of quantity first, so the join
    with the customers moves few of them.
    """
    day, bought = fx.utc_day("order_timestamp").alias("order_date"), F.coalesce(F.col("quantity") > 0, F.lit(False)).alias("bought")
    counted = bronze.groupBy("customer_id", day, bought).agg(F.count(F.lit(1)).alias("order_rows"), F.sum("quantity").alias("books"))
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    outcome = F.when(F.col("known").isNull(), UNKNOWN).when(~F.col("bought"), NONE_BOUGHT).otherwise(KEPT)
    return (counted.join(known, "customer_id", "left").groupBy("order_date", outcome.alias("outcome"))
            .agg(F.sum("order_rows").alias("order_rows"), F.sum("books").alias("books")))


def reconcile(pipeline: MultiHop, customers: DataFrame, path: str) -> DataFrame:
    """Write the outcomes of all bronze rows to ``path``, or raise if silver and gold do not hold exactly the kept ones.

    ``customers`` are those that silver was joined to.
    """
    spark = pipeline.spark
    for table in (pipeline.bronze, pipeline.silver, pipeline.gold):
        spark.catalog.refreshTable(table)
    order_outcomes(spark.table(pipeline.bronze), customers).write.parquet(path)
    outcomes = spark.read.parquet(path)

    day = lambda time: fx.utc_day(F.unix_seconds(time)).alias("order_date")
    none = F.lit(0).cast("bigint")
    layers = [outcomes.where(F.col("outcome") == KEPT).select("order_date", F.col("order_rows").alias("kept_rows"), none.alias("silver_rows"), F.col("books").alias("kept_books"), none.alias("gold_books")),
              pipeline.silver_rows().groupBy(day("order_timestamp")).agg(F.count(F.lit(1)).alias("silver_rows")),
              spark.table(pipeline.gold).groupBy(day("order_date")).agg(F.sum("books_count").alias("gold_books"))]
    names = ["kept_rows", "silver_rows", "kept_books", "gold_books"]
    merged = layers[0].unionByName(layers[1], allowMissingColumns=True).unionByName(layers[2], allowMissingColumns=True)
    sums = merged.groupBy("order_date").agg(*(F.coalesce(F.sum(name), none).alias(name) for name in names))
    wrong = sums.where("kept_rows <> silver_rows OR kept_books <> gold_books").orderBy("order_date")
    if found := wrong.limit(10).collect():
        raise LayersDisagree("; ".join(f"{r['order_date']}: {', '.join(f'{r[n]} {n}' for n in names)}" for r in found))
    counted = outcomes.agg(F.coalesce(F.sum("order_rows"), none)).first()[0]
    if counted != (total := spark.table(pipeline.bronze).count()):
        raise LayersDisagree(f"{counted} of {total} bronze rows are accounted for")
    return outcomes


# Expected result as SQL (DuckDB dialect, input tables as views by name).

ORDER_OUTCOMES_SQL = f"""
SELECT CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS order_date,
       CASE WHEN c.customer_id IS NULL THEN '{UNKNOWN}' WHEN quantity > 0 THEN '{KEPT}' ELSE '{NONE_BOUGHT}' END AS outcome,
       count(*) AS order_rows, CAST(sum(quantity) AS BIGINT) AS books
FROM book_orders o LEFT JOIN customer_feed c ON o.customer_id = c.customer_id GROUP BY 1, 2
"""
