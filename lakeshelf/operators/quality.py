"""Data-quality rules and key audits.

Declared keys are not enforced by Parquet tables, so they are checked by
jobs: duplicate or NULL primary keys, orphan foreign keys, and header totals
that disagree with their lines.  Expectations drop failing rows and count
them with ``observe``, which works for batch and streaming DataFrames alike
and costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeshelf.operators.lookup import missing_in


def expect_or_drop(df: DataFrame, rule: str, predicate: Column, observation: Observation | str | None = None) -> DataFrame:
    """Keep rows where ``predicate`` is true; a false or NULL result is a violation.

    The counts ``<rule>_rows`` and ``<rule>_dropped`` are attached as observed
    metrics under ``observation`` (an ``Observation`` for batch jobs, or a name
    whose metrics appear in a streaming query's progress).
    """
    passed = F.coalesce(predicate, F.lit(False))
    metrics = [F.count(F.lit(1)).alias(f"{rule}_rows"),
               F.sum(F.when(passed, 0).otherwise(1)).alias(f"{rule}_dropped")]
    observed = df.observe(observation if observation is not None else rule, *metrics)
    return observed.where(passed)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row has one.

    Values compare exactly; the count includes whole repeated rows.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where((F.col(count_name) > 1) | any_null))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent row exactly."""
    return missing_in(child, parent, key, parent_key)


def header_mismatch(df: DataFrame, header_to_lines: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Rows whose header value is NULL or differs from the sum over its lines.

    ``header_to_lines`` maps a header column to ``(array column, line field,
    output name)``; the line sums skip NULL values and are 0 for NULL or empty
    arrays.  Computed per row with a higher-order function, so no shuffle.
    """
    from lakeshelf.functions.arrays import line_sum

    out = df
    bad = None
    for header, (arr, field, name) in header_to_lines.items():
        out = out.withColumn(name, line_sum(arr, field))
        cond = F.col(header).isNull() | (F.col(header) != F.col(name))
        bad = cond if bad is None else (bad | cond)
    return out.where(bad)
