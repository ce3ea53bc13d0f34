"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import new_work_dir


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the least node among them and itself.

    ``links`` has both directions for a step over larger neighbours, or only
    links from larger to smaller nodes for a step over smaller ones.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "_a")
    joined = links.join(least, F.col("a") == F.col("_a"))
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                            F.struct("a", F.col("least").alias("b")))).alias("link"))
    return moved.select("link.*").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, its least reachable node, for all nodes with links.

    ``links`` has columns ``a`` and ``b`` of whole numbers.  Links are moved in
    turns to the least node among larger and among smaller neighbours, until
    each node hangs directly on the least one; this takes few turns even for
    long chains.  Every turn is written to shared storage.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        now.write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = now.union(now.select("b", "a"))
        before, turn, now = state, turn + 1, _toward_least(_toward_least(both, larger_only=True), larger_only=False)
