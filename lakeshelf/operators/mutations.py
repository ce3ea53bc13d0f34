"""Row-level changes expressed as DataFrame transformations.

Parquet tables cannot be updated in place, so an update, delete, merge or
change-feed apply returns the new rows; the caller writes them as the next
table version (see ``plans.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is true; rows where it is false or NULL are unchanged.

    All assignments see the old row, as in SQL ``UPDATE``; each result is cast
    back to its column's type.
    """
    types = dict(df.dtypes)
    changed = {c: F.when(predicate, e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()}
    return df.withColumns(changed)


def delete_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Remove rows where ``predicate`` is true (all rows without a predicate); schema kept."""
    if predicate is None:
        return df.where(F.lit(False))
    return df.where(~F.coalesce(predicate, F.lit(False)))


def rows_to_insert(target: DataFrame, source: DataFrame, keys: list[str], condition: Column | None = None) -> DataFrame:
    """The rows that ``MERGE ... WHEN NOT MATCHED [AND condition] THEN INSERT *`` adds, by an anti join.

    These are the source rows passing ``condition`` whose key matches no target
    row, with the target's columns; a NULL key never matches, so such rows are
    always inserted, and unmatched duplicates are all inserted.  Only the
    target's distinct keys are shuffled against the source.
    """
    src = source if condition is None else source.where(F.coalesce(condition, F.lit(False)))
    target_keys = target.select(*[F.col(k).alias(f"__target_{i}") for i, k in enumerate(keys)]).distinct()
    matched = [F.col(k) == F.col(f"__target_{i}") for i, k in enumerate(keys)]
    return src.join(target_keys, on=matched, how="left_anti").select(*target.columns)


def merge_insert(target: DataFrame, source: DataFrame, keys: list[str], condition: Column | None = None) -> DataFrame:
    """The target with the rows of :func:`rows_to_insert` added."""
    return target.unionByName(rows_to_insert(target, source, keys, condition))


def latest_change_per_key(changes: DataFrame, key: str, order_cols: list[Column], value_cols: list[str]) -> DataFrame:
    """The deciding change per key: the greatest ``order_cols`` tuple (NULL lowest).

    ``max`` over a struct is an ordinary aggregate with map-side partial
    aggregation, so a key with many changes does not pile into one task the
    way a window sort would.
    """
    names = [f"__o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(v) for v in value_cols])
    return (changes.groupBy(key).agg(F.max(packed).alias("__win"))
            .select(key, *[F.col("__win")[n].alias(n) for n in names],
                    *[F.col("__win")[v].alias(v) for v in value_cols]))


def apply_changes(current: DataFrame, changes: DataFrame, key: str, status: str, time_col: str,
                  value_cols: list[str], tie_breakers: list[str] | None = None) -> DataFrame:
    """Apply a change feed: the latest change per key wins; a deciding DELETE removes the key.

    ``status`` is read case-insensitively (INSERT, UPDATE, DELETE).  Among
    changes tied on ``time_col`` a DELETE wins, then the greatest values of
    ``tie_breakers`` (default ``value_cols``) in order, NULL lowest.  An UPDATE
    of a key never inserted still creates the row.  Keys without changes keep
    their current row; repeated change rows act once; rows with a NULL key are
    ignored.  The result does not depend on the feed's row order.
    """
    tie_breakers = tie_breakers if tie_breakers is not None else value_cols
    feed = (changes.where(F.col(key).isNotNull())
            .withColumn("__is_delete", F.upper(F.col(status)) == F.lit("DELETE")))
    order = [F.col(time_col), F.col("__is_delete")] + [F.col(c) for c in tie_breakers]
    winners = latest_change_per_key(feed, key, order, value_cols)
    deleted = F.col("__o1")
    w = winners.select(key, deleted.alias("__deleted"), *[F.col(v).alias(f"__new_{v}") for v in value_cols])
    joined = current.join(w, on=key, how="full_outer")
    has_change = F.col("__deleted").isNotNull()
    out = joined.where(~F.coalesce(F.col("__deleted"), F.lit(False)))
    return out.select(key, *[F.when(has_change, F.col(f"__new_{v}")).otherwise(F.col(v)).alias(v)
                             for v in value_cols])
