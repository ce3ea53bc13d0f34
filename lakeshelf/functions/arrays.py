"""Expressions over arrays of structs, such as an order's lines.

All are built-in higher-order or collection functions evaluated in the JVM;
none explodes rows, so they keep one output row per input row.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element(arr, index: int) -> Column:
    """Zero-based element; NULL when the array is NULL or too short (never an error)."""
    return F.get(_col(arr), index)


def first_line(arr) -> Column:
    return element(arr, 0)


def field_of_lines(arr, field: str) -> Column:
    """The array of one field of every struct, in order (NULL for a NULL element)."""
    return _col(arr).getField(field)


def lines_where(arr, predicate) -> Column:
    """Sub-array of elements where ``predicate(x)`` is true, order kept."""
    return F.filter(_col(arr), predicate)


def line_sum(arr, field: str) -> Column:
    """Sum of a numeric field over the array, NULL values skipped; 0 for NULL or empty arrays."""
    total = F.aggregate(
        _col(arr), F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x.getField(field), F.lit(0).cast("bigint")))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def discounted(values, factor: str = "0.8") -> Column:
    """Each value times an exact decimal factor, truncated toward zero to INT.

    The factor is a decimal literal, so ``7 * 0.8`` is exactly 5.6 and
    truncates to 5 (and ``-7`` to ``-5``); NULL stays NULL.
    """
    lit = F.lit(Decimal(factor))
    return F.transform(_col(values), lambda v: (v * lit).cast("int"))
