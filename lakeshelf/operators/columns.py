"""Column-name hygiene before writing."""

from pyspark.sql import DataFrame


def sanitize_columns(df: DataFrame, replace: str = " ", by: str = "_") -> DataFrame:
    """Replace ``replace`` with ``by`` in every column name; raise if two names collide.

    Values, types and column order are unchanged.  Raising before any write
    means a colliding input writes nothing.
    """
    names = [c.replace(replace, by) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)
