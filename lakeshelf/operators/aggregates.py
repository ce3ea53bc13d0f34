"""Grouped aggregations.

All of them aggregate partially on the map side before the shuffle, so a hot
key (one customer holding a large share of the rows) is combined inside each
task and shuffles only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import new_work_dir


def count_non_null_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per distinct ``key`` (NULL is one group), the number of non-NULL ``value``s."""
    return df.groupBy(key).agg(F.count(value).alias(name))


def pivot_sum(df: DataFrame, key: str, pivot_col: str, values: list[str], measure: str) -> DataFrame:
    """One row per ``key`` and one column per listed pivot value holding the sum of ``measure``.

    Written as conditional sums in a single aggregation, which is what a pivot
    with a fixed value list means: one shuffle, partial aggregation, and no
    job to discover the values.  A cell is NULL when no row (or only NULL
    measures) matched; keys whose rows match no listed value keep an all-NULL row.
    """
    cells = [F.sum(F.when(F.col(pivot_col) == F.lit(v), F.col(measure))).alias(v) for v in values]
    return df.groupBy(key).agg(*cells)


def flatten_distinct(arrays) -> Column:
    """Distinct elements over an array of arrays, sorted (NULL kept once, first)."""
    a = F.col(arrays) if isinstance(arrays, str) else arrays
    return F.sort_array(F.array_distinct(F.flatten(a)))


def top_ranked(df: DataFrame, order: Column, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead under ``order``) is at most ``k``; ties kept.

    Filtering a rank on an unpartitioned window lets Spark insert a
    per-partition group limit before the single-partition exchange, so only
    about ``k`` rows per task are shuffled however large the input is.
    """
    w = Window.orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def approx_distinct_by(df: DataFrame, key, value: str, name: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count per group; sketches merge on the map side."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles_by(df: DataFrame, key, value: str, probabilities: list[float],
                        names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from mergeable quantile summaries.

    The rank error is at most ``n / accuracy``; memory per group is bounded by
    the accuracy, not by the group size.
    """
    q = F.percentile_approx(value, probabilities, accuracy)
    return (df.groupBy(key).agg(q.alias("__q"))
            .select(key if isinstance(key, str) else key,
                    *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]))


def _prefix_before(df: DataFrame, order_col: str, value_col: str, name: str, ranges: int | None,
                   total: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: ``total`` of ``value_col`` over all rows with a smaller ``order_col``, which is unique.

    A distributed prefix scan: rows are range-partitioned by ``order_col``,
    each range's total is taken (one row per range), a running total over
    those few rows gives each range the carry-in from the ranges before it,
    and a window inside each range finishes the scan.  No task holds more
    than one range, and only ``ranges`` rows are broadcast.
    """
    spark = df.sparkSession
    n = ranges or max(1, spark.sparkContext.defaultParallelism)
    # Written once, so that both uses below see the same range numbers.
    path = new_work_dir(spark, "ranges")
    df.repartitionByRange(n, order_col).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    parted = spark.read.parquet(path)
    per_range = parted.groupBy("__range").agg(total(F.col(value_col)).alias("__total"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("__range", total(F.col("__total")).over(before).alias("__carry"))
    inside = Window.partitionBy("__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (parted.withColumn("__inside", total(F.col(value_col)).over(inside))
            .join(F.broadcast(carry), "__range")
            .withColumn(name, join(F.col("__carry"), F.col("__inside")))
            .drop("__range", "__carry", "__inside"))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value_col`` over all rows with a smaller ``order_col`` (NULL for the first row).

    ``order_col`` is unique, NULL being the least.
    """
    return _prefix_before(df, order_col, value_col, name, ranges, F.max, F.greatest)


def prefix_sum_before(df: DataFrame, order_col: str, value_col: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over all rows with a smaller ``order_col`` (0 for the first row).

    ``order_col`` is unique, NULL being the least.
    """
    return _prefix_before(df, order_col, value_col, name, ranges, F.sum,
                          lambda carry, inside: F.coalesce(carry, F.lit(0)) + F.coalesce(inside, F.lit(0)))


def count_lower(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: how many rows have a lower ``value``, NULL being the lowest.

    Rows are counted per distinct value before these are sorted.
    """
    counts = prefix_sum_before(df.groupBy(value).agg(F.count(F.lit(1)).alias("__n")), value, "__n", name)
    return df.join(counts.select(F.col(value).alias("__value"), name), F.col(value).eqNullSafe(F.col("__value")), "left").drop("__value")


def next_in_group(df: DataFrame, group: str, order: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the next greater ``order`` in the row's ``group``, NULL in its last row.

    ``order`` is unique within a group, NULL being the least.  Rows are sorted in
    ranges by both columns, so a group with very many rows is worked on by several
    tasks; the last row of a range finds its successor in one small row per range.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "successors")
    # Written once, so that both uses below see the same range numbers.
    (df.repartitionByRange(ranges or max(1, spark.sparkContext.defaultParallelism), group, order)
     .withColumn("__range", F.spark_partition_id()).write.parquet(path))
    parted, row = spark.read.parquet(path), F.struct(F.col(group).alias("group"), F.col(order).alias("order"))
    heads = parted.groupBy("__range").agg(F.min(row).alias("__head"))
    after = heads.select("__range", F.lead("__head").over(Window.orderBy("__range")).alias("__after"))
    inside = Window.partitionBy("__range").orderBy(group, order)
    following = F.coalesce(F.lead(row).over(inside), F.col("__after"))
    return (parted.join(F.broadcast(after), "__range").withColumn("__next", following)
            .withColumn(name, F.when(F.col("__next.group").eqNullSafe(F.col(group)), F.col("__next.order")))
            .drop("__range", "__after", "__next"))
