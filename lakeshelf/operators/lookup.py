"""Joins of a large fact input to a lookup (dimension) input.

No broadcast is forced: Catalyst broadcasts the lookup only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the
real size at run time); a larger lookup gets a shuffle join, where AQE's skew
handling splits a hot key such as one customer holding a tenth of all orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on exact equality of ``key``; a NULL key never matches.

    ``how`` is ``inner`` (facts without a match are dropped) or ``left``
    (kept, with NULL lookup columns).  Project and filter the lookup before
    calling, so only the needed columns are scanned and shuffled.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"lookup_join supports inner and left joins, not {how!r}")
    return facts.join(lookup, on=key, how=how)


def missing_in(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` with a non-NULL key that equals no ``parent`` key (an anti join)."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("__parent_key"), "left_anti"))


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, valid_to: str, slots: int = 64) -> DataFrame:
    """Left join of each fact to the version of its ``key`` that was valid ``at`` its time.

    A version holds from ``valid_from`` up to, but not including, ``valid_to``;
    NULL leaves that end open.  Versions of one key do not overlap.  Times are
    whole numbers.  A fact without a time or a key has no version.

    The time in which versions change is cut into ``slots``, and a version stands
    in every slot that it touches.  A fact thus meets only the versions of its key
    in its own slot, and there are at most ``slots`` more rows per key than versions.
    """
    first, last = versions.agg(F.min(F.least(valid_from, valid_to)), F.max(F.greatest(valid_from, valid_to))).first()
    first, last = first or 0, last or 0
    width = (last - first) // slots + 1

    def slot(time: Column) -> Column:
        return F.when(time.isNotNull(), F.floor((F.least(F.greatest(time, F.lit(first)), F.lit(last)) - first) / width))

    spread = versions.select(F.col(key).alias("__key"), F.col(valid_from).alias("__from"), F.col(valid_to).alias("__to"),
                             *[c for c in versions.columns if c not in (key, valid_from, valid_to)])
    spread = spread.withColumn("__slot", F.explode(F.sequence(slot(F.coalesce("__from", F.lit(first))), slot(F.coalesce("__to", F.lit(last))))))
    time = F.col(at)
    valid = (F.col("__from").isNull() | (F.col("__from") <= time)) & (F.col("__to").isNull() | (time < F.col("__to")))
    return (facts.join(spread, (F.col(key) == F.col("__key")) & (slot(time) == F.col("__slot")) & valid, "left")
            .drop("__key", "__from", "__to", "__slot"))
