"""Delimited text files: typed reads, fail-fast loads and appending exports.

Quoting follows RFC 4180 (a quote inside a quoted field is doubled), white
space inside fields is kept on read and write, and an empty unquoted field
reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _csv_options(sep: str) -> dict:
    return {"sep": sep, "header": "true", "quote": '"', "escape": '"'}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files read with Spark's defaults: ',' separator, every column a
    string named ``_c0``, ``_c1``, ..., and the header line kept as data.

    Useful to look at files before declaring their layout; a ';'-separated
    file mostly reads as one column.
    """
    return spark.read.csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV files with a header line and a declared schema.

    PERMISSIVE: a cell that does not fit its type becomes NULL, missing
    trailing fields are NULL and surplus fields are dropped.  FAILFAST: any
    malformed record raises when the rows are read.  Blank lines are skipped.
    """
    return spark.read.options(**_csv_options(sep), mode=mode).schema(schema).csv(path)


def register_csv_table(spark: SparkSession, name: str, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """An external, typed catalog table over a folder of CSV files."""
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, **_csv_options(sep))
    return spark.table(name)


def stage_csv_view(spark: SparkSession, name: str, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """A session view over typed CSV files, for staging a merge source."""
    df = read_typed_csv(spark, path, schema, sep)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def load_failfast(spark: SparkSession, path: str, schema: T.StructType, target: str, sep: str = ";") -> DataFrame:
    """Load CSV into Parquet at ``target`` only if every record is well formed.

    Writing parses every field of every record (a bare count would skip the
    fields), and the output committer publishes files only when the whole
    job succeeds, so a malformed record raises and leaves no rows behind.
    """
    rows = read_typed_csv(spark, path, schema, sep, mode="FAILFAST")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)


def append_csv(df: DataFrame, folder: str, sep: str = ";") -> None:
    """Append ``df`` as CSV files with a header; existing files stay in place."""
    (df.write.mode("append").options(**_csv_options(sep))
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read back a folder written by ``append_csv`` (quoted values may span lines)."""
    return (spark.read.options(**_csv_options(sep)).option("multiLine", "true")
            .schema(schema).csv(folder))
