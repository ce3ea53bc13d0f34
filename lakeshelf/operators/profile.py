"""Profile of a table's columns: how full they are, how many values they have and their range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _comparable(value: Column, kind: T.DataType) -> Column:
    """What is counted and compared of a value: the number of elements of an array or map, a struct's JSON text."""
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return F.when(value.isNotNull(), F.size(value))
    if isinstance(kind, (T.StructType, T.VariantType)):
        return F.to_json(value)
    return F.hex(value) if isinstance(kind, T.BinaryType) else value


def _profile(rows: DataFrame, columns: list[tuple[str, Column]], rsd: float) -> DataFrame:
    """One row for each ``(name, value)``, from one pass over ``rows``."""
    values = rows.select(*(value.alias(f"v{n}") for n, (_, value) in enumerate(columns)))
    found = values.agg(F.count(F.lit(1)).alias("entries"), *(
        F.struct(F.lit(name).alias("column_name"), F.count(f"v{n}").alias("filled"), F.approx_count_distinct(f"v{n}", rsd).alias("distinct_estimate"),
                 F.min(f"v{n}").cast("string").alias("min_value"), F.max(f"v{n}").cast("string").alias("max_value")).alias(f"c{n}")
        for n, (name, _) in enumerate(columns)))
    return (found.select("entries", F.explode(F.array(*(f"c{n}" for n in range(len(columns))))).alias("c"))
            .select("c.column_name", "entries", (F.col("entries") - F.col("c.filled")).alias("nulls"),
                    "c.distinct_estimate", "c.min_value", "c.max_value"))


def column_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row per column of any table, and one per field of the structs in an array column (``array.field``).

    ``entries`` counts rows, or elements for such fields, and ``nulls`` those that
    are NULL; a NULL element has NULL fields.  The rest describes the others: an
    estimate of how many distinct ones there are, with the relative standard
    deviation ``rsd``, and the smallest and greatest as text.  Arrays and maps are
    compared by their number of elements, structs as JSON text and binary values
    as hexadecimal digits.

    The table is read once, and once more for each array of structs.  What leaves
    a task is one row of sketches, however large the table is.
    """
    parts = [_profile(df, [(f.name, _comparable(_quoted(f.name), f.dataType)) for f in df.schema.fields], rsd)] if df.columns else []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            inner = field.dataType.elementType.fields
            if inner:
                elements = df.select(F.explode(_quoted(field.name)).alias("element"))
                parts.append(_profile(elements, [(f"{field.name}.{f.name}", _comparable(F.col("element")[f.name], f.dataType)) for f in inner], rsd))
    if not parts:
        raise ValueError("the table has no columns")
    return reduce(DataFrame.unionAll, parts)
