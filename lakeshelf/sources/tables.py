"""Catalog tables and views over Parquet: create, replace, overwrite, append.

Writes through the catalog check the column count themselves; ``conform``
does the same check for path-based writes and casts by position, so a write
with an extra column is refused before any file is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A write whose columns do not fit the table."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` by position to ``schema`` (names and types), as an insert does.

    Nested values are cast too, so unnamed or differently named struct fields
    take the table's field names.  A different column count raises.
    """
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(f"cannot write {len(df.columns)} columns {df.columns} into a table with "
                             f"{len(schema.fields)} columns {schema.fieldNames()}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def create_table_as(df: DataFrame, name: str, path: str | None = None, comment: str | None = None) -> None:
    """``CREATE TABLE name AS query``: materialize rows and take their schema.

    With ``path`` the table is external: dropping it keeps the files.
    """
    writer = df.write.format("parquet").mode("errorifexists")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    if comment is not None:
        set_comment(df.sparkSession, name, comment)


def replace_table(df: DataFrame, name: str, comment: str | None = None) -> None:
    """``CREATE OR REPLACE TABLE name AS query``: rows and schema replaced."""
    df.write.format("parquet").mode("overwrite").saveAsTable(name)
    if comment is not None:
        set_comment(df.sparkSession, name, comment)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """``INSERT OVERWRITE``: replace rows, keep the table's schema (checked first)."""
    spark = df.sparkSession
    conform(df, spark.table(name).schema).write.insertInto(name, overwrite=True)


def insert_append(df: DataFrame, name: str) -> None:
    """``INSERT INTO``: append by position (a rerun duplicates rows)."""
    spark = df.sparkSession
    conform(df, spark.table(name).schema).write.insertInto(name, overwrite=False)


def create_declared_table(spark: SparkSession, name: str, ddl: str, location: str | None = None,
                          comment: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS name (ddl) USING parquet``; a second call changes nothing."""
    loc = f" LOCATION '{location}'" if location else ""
    com = f" COMMENT '{_sql_string(comment)}'" if comment is not None else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{loc}{com}")


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = '{_sql_string(comment)}')")


def table_comment(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Comment":
            return row[1]
    return None


def table_location(spark: SparkSession, name: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    raise KeyError(f"no location for {name}")


def stored_view(spark: SparkSession, name: str, query: str) -> None:
    """A view saved in the catalog; every read re-runs ``query`` and sees later writes."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def session_view(df: DataFrame, name: str) -> None:
    """A view visible only to the session that made it."""
    df.createOrReplaceTempView(name)


def application_view(df: DataFrame, name: str) -> str:
    """A view shared by all sessions of the application, read as ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def _sql_string(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")
