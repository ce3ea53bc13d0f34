"""Mixing sources to target weights, with a limit on how often a text repeats.

Each source is meant to get its weight's share of the mix, but no more than
``max_epochs`` times what it holds; what it cannot take goes to the others by
weight, until no target is above its limit (water-filling).  A source's target
is met by whole repetitions of all its texts and a seeded sample for the rest.

The sample is cut by hash: texts fall into ``SLOTS`` slots, slots are taken in
order until the target is reached, and texts of the slot where that happens are
taken one by one, so that at most one text of a source is cut.  That slot is put in
order by hashes and sizes alone.  Texts are never shuffled, except copies of the
one that is cut, so a source with most of the texts is hardly heavier than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import new_work_dir

#: Slots per source; the texts of one slot are put in order to end a sample.
SLOTS = 4096
_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, as written."""
    words = F.split(F.regexp_replace(text, f"^[{_SPACE}]+", ""), f"(?<=[{_SPACE}])(?=[^{_SPACE}])")
    return F.rtrim(F.array_join(F.slice(words, F.lit(1), count.cast("int")), ""))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    chosen = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", chosen.cast("double"))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight`` (one row per source).

    The mix holds ``share`` times all sizes, or less if every source reaches its limit.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    # The level rises while sources are at their limits and falls after them.
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)).cast("double"))
            .drop("level"))


def _slot(key: Column, text: Column, seed: int) -> Column:
    """A text's slot; the text itself counts too, so that texts without a key are spread as well."""
    return F.pmod(F.xxhash64(key, text, F.lit(seed)), F.lit(SLOTS))


def _sample_ends(docs: DataFrame, targets: DataFrame, order: Column, slot: Column, text: str, source: str) -> DataFrame:
    """``targets`` with ``_end``, the ``order`` of the text where each source's sample ends, and ``_left``, what it gives.

    Texts of the last slot are taken in ``order``; of each, only that number and its size are sorted.
    """
    last = (docs.select(F.col(source).alias("_of"), F.col(text).alias("_text"), order.alias("_order"), slot.alias("_slot"))
            .join(targets, F.col("_of").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_cut")))
            .groupBy("_source", "_rest", "_order").agg(F.sum(word_count(F.col("_text"))).alias("size")))
    before = F.sum("size").over(Window.partitionBy("_source").orderBy("_order")) - F.col("size")
    ends = (last.withColumn("before", before).where(F.col("before") + F.col("size") >= F.col("_rest"))
            .groupBy(F.col("_source").alias("_ended")).agg(F.min(F.struct("_order", (F.col("_rest") - F.col("before")).alias("left"))).alias("end")))
    return (targets.join(ends, F.col("_source").eqNullSafe(F.col("_ended")), "left")
            .select(*targets.columns, F.col("end._order").alias("_end"), F.col("end.left").alias("_left")))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: float = 2.0, seed: int = 7,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted) to each row.

    ``weights`` go to the sources in turn (see :func:`cycled_weights`).  Null is
    a source of its own, after the others; texts without words take nothing.
    Columns of ``docs`` with the names of the new ones are replaced.
    The same rows and seed give the same mix, however the rows are partitioned.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mix")
    (docs.select(F.col(source).alias("source"), _slot(F.col(key), F.col(text), seed).alias("slot"), word_count(F.col(text)).alias("size"))
     .groupBy("source", "slot").agg(F.sum("size").alias("size")).write.parquet(f"{folder}/slots"))
    slots = spark.read.parquet(f"{folder}/slots")
    sizes = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (fill_targets(cycled_weights(sizes, weights), share, max_epochs)
               .withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
               .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("slot")) - F.col("size")
    cut = (slots.withColumn("before", before).withColumnRenamed("source", "of")
           .join(targets, F.col("of").eqNullSafe(F.col("source")))
           .where((F.col("before") <= F.col("extra")) & (F.col("size") > 0))
           .groupBy("source").agg(F.max(F.struct("slot", "before", "size")).alias("cut")))
    # One row per source: a table whose size Spark knows when it chooses how to join.
    (targets.withColumnRenamed("source", "of").join(cut, F.col("of").eqNullSafe(F.col("source")), "left")
     .select(F.col("of").alias("_source"), "source_size", "target", "whole", F.col("cut.slot").alias("_cut"),
             F.round(F.col("extra") - F.col("cut.before")).cast("long").alias("_rest"))
     .coalesce(1).write.parquet(f"{folder}/targets"))
    slot, order = _slot(F.col(key), F.col(text), seed), F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    _sample_ends(docs, spark.read.parquet(f"{folder}/targets"), order, slot, text, source).coalesce(1).write.parquet(f"{folder}/ends")
    new = ["size", "source_size", "target", "taken"]
    kept = [c for c in docs.columns if c not in new]
    placed = (docs.select(*kept, slot.alias("_slot"), order.alias("_order"))
              .join(spark.read.parquet(f"{folder}/ends"), F.col(source).eqNullSafe(F.col("_source"))))
    at_end = F.coalesce((F.col("_slot") == F.col("_cut")) & (F.col("_order") == F.col("_end")), F.lit(False))
    sampled = (F.col("_slot") < F.col("_cut")) | ((F.col("_slot") == F.col("_cut")) & (F.col("_order") < F.col("_end")))
    # Words are counted after the rows are told apart, so once for each text.
    inner = placed.where(~at_end).withColumn("size", word_count(F.col(text))).withColumn("_again", F.when(sampled, F.col("size")).otherwise(0))
    # Usually one text of a source; its copies without a key share a place and are taken one by one.
    earlier = Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    last = placed.where(at_end).withColumn("size", word_count(F.col(text))).withColumn("_again", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return (inner.union(last).withColumn("taken", (F.col("size") * F.col("whole") + F.col("_again")).cast("long"))
            .select(*kept, *new))


def repeated(mixed: DataFrame, text: str = "text") -> DataFrame:
    """Rows of :func:`mix` as often as the mix takes them; a last row may hold only the text's first words."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    return (mixed.where("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .withColumn(text, F.when(rest >= F.col("size"), F.col(text)).otherwise(first_words(F.col(text), rest)))
            .drop("_copy"))
