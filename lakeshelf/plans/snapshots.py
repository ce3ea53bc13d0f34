"""Numbered versions of a Parquet table: time travel, restore, history, differences and retention.

A versioned table is a folder of ordinary tables:

* ``rows``    -- the rows of every write, in a partition ``_part`` of their own;
* ``runs``    -- one row per version: when it was written, by which operation, its
  schema, and ``parts``, the parts that hold its rows;
* ``expired`` -- the versions that retention removed;
* ``counts``  -- row counts of versions that :meth:`VersionedTable.history` reported.

Reading a version filters ``rows`` by its parts.  An append keeps the parts of the
version before and adds one, a restore takes those of an older version, and a
version without rows has none, so none of these copies rows.

Rows are written before their version is; a write that fails leaves a part that no
version names.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.operators.mutations import delete_where
from lakeshelf.session import FileSystem
from lakeshelf.sources.tables import conform

DEFAULT_RETAIN_HOURS = 168

_RUNS = "version BIGINT, changed_at TIMESTAMP, operation STRING, columns STRING, parts ARRAY<BIGINT>"
_COUNTS = "version BIGINT, num_rows BIGINT, rows_added BIGINT, rows_removed BIGINT"
_VERSIONS = "version BIGINT"


class VersionNotFound(KeyError):
    """A version that never existed or was removed by retention."""


class VersionedTable:
    """A Parquet table with numbered, readable versions (single writer)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark, self.path)
        self._written: set[int] = set()

    # ----------------------------------------------------------------- runs
    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: T.StructType) -> "VersionedTable":
        """Create the table as version 0 with no rows."""
        return cls._new(spark, path)._record("CREATE TABLE", [], schema)

    @classmethod
    def create_as(cls, spark: SparkSession, path: str, df: DataFrame,
                  operation: str = "CREATE TABLE AS SELECT") -> "VersionedTable":
        """Create the table from a query's rows and schema as version 0."""
        table = cls._new(spark, path)
        return table._record(operation, [table._write(df)], df.schema)

    @classmethod
    def _new(cls, spark: SparkSession, path: str) -> "VersionedTable":
        table = cls(spark, path)
        if table.fs.exists(f"{table.path}/runs"):
            raise FileExistsError(f"a versioned table already exists at {path}")
        return table

    def _table(self, name: str, ddl: str) -> DataFrame:
        if not self.fs.exists(f"{self.path}/{name}"):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(f"{self.path}/{name}")

    def _add(self, name: str, ddl: str, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def _runs(self) -> DataFrame:
        """Runs of the versions that can still be read."""
        return self._table("runs", _RUNS).join(self._table("expired", _VERSIONS), "version", "left_anti")

    def _run(self, version: int | None = None) -> Row:
        """The run of a version, or of the latest one."""
        found = self._runs().where(F.lit(True) if version is None else F.col("version") == version).orderBy(F.desc("version")).first()
        if found is None:
            raise VersionNotFound(f"{self.path} has no version {'' if version is None else version} that can be read")
        return found

    def _record(self, operation: str, parts: list[int], schema: T.StructType, after: Row | None = None) -> "VersionedTable":
        now = datetime.now(timezone.utc)
        if after:
            now = max(now, after["changed_at"].astimezone(timezone.utc) + timedelta(milliseconds=1))
        self._add("runs", _RUNS, [(after["version"] + 1 if after else 0, now, operation, schema.json(), parts)])
        return self

    def _next(self, operation: str, parts: list[int], schema: T.StructType, after: Row) -> int:
        self._record(operation, parts, schema, after)
        return after["version"] + 1

    def versions(self) -> list[int]:
        """Versions that can still be read, oldest first."""
        return [r["version"] for r in self._runs().select("version").orderBy("version").collect()]

    def latest_version(self) -> int:
        return self._run()["version"]

    def schema(self, version: int | None = None) -> T.StructType:
        return _schema(self._run(version))

    # ---------------------------------------------------------------- write
    def _write(self, df: DataFrame, max_records_per_file: int = 0, row_group_bytes: int | None = None) -> int:
        part = uuid.uuid4().int >> 66
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        if row_group_bytes:
            writer = writer.option("parquet.block.size", row_group_bytes)
        writer.parquet(f"{self.path}/rows/_part={part}")
        self._written.add(part)
        return part

    def overwrite(self, df: DataFrame, operation: str = "WRITE", *, new_schema: bool = False, max_records_per_file: int = 0,
                  row_group_bytes: int | None = None) -> int:
        """Replace the rows.  Rows are cast by position to the table schema
        (a column-count mismatch raises and leaves the table unchanged) unless
        ``new_schema`` replaces the schema too."""
        now = self._run()
        schema = df.schema if new_schema else _schema(now)
        return self._next(operation, [self._write(conform(df, schema), max_records_per_file, row_group_bytes)], schema, now)

    def append(self, df: DataFrame, operation: str = "WRITE", *, max_records_per_file: int = 0) -> int:
        """Add rows (cast by position to the table schema) as a new version."""
        now = self._run()
        return self._next(operation, [*now["parts"], self._write(conform(df, _schema(now)), max_records_per_file)], _schema(now), now)

    def delete(self, predicate: Column) -> int:
        """Remove the rows for which ``predicate`` is true; parts without such rows are kept as they are."""
        now = self._run()
        rows = self._rows(now["parts"], _schema(now))
        touched = [r["_part"] for r in rows.where(predicate).select("_part").distinct().collect()]
        kept = [part for part in now["parts"] if part not in touched]
        rest = [self._write(delete_where(self._rows(touched, _schema(now)).drop("_part"), predicate))] if touched else []
        return self._next("DELETE", kept + rest, _schema(now), now)

    def delete_all(self, operation: str = "DELETE") -> int:
        """Remove every row; the schema stays and the version reads as empty."""
        now = self._run()
        return self._next(operation, [], _schema(now), now)

    def restore(self, version: int) -> int:
        """Make ``version`` current again as a new version; no data is copied."""
        old = self._run(version)
        return self._next("RESTORE", old["parts"], _schema(old), self._run())

    # ----------------------------------------------------------------- read
    def _rows(self, parts: list[int], schema: T.StructType) -> DataFrame:
        """Rows of ``parts`` with their ``_part``."""
        columns = T.StructType([*schema.fields, T.StructField("_part", T.LongType())])
        if not parts:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(f"{self.path}/rows").where(F.col("_part").isin(parts))

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the latest) exactly, as a bag."""
        run = self._run(version)
        return self._rows(run["parts"], _schema(run)).drop("_part")

    def data_files(self, version: int | None = None) -> list[tuple[str, int]]:
        """Data files of a version with their sizes (metadata only)."""
        return [file for part in self._run(version)["parts"] for file in self.fs.data_files(f"{self.path}/rows/_part={part}")]

    def _changes(self, steps: DataFrame, schema: T.StructType) -> DataFrame:
        """Per step and distinct row, how many copies more (or fewer) ``parts`` hold than ``before``.

        ``steps`` has ``version``, ``before`` and ``parts``.  Parts that both name
        cancel out and are not read.
        """
        side = lambda own, other, sign: steps.select("version", F.explode(F.array_except(own, other)).alias("_part"), F.lit(sign).alias("_sign"))
        changed = side("parts", "before", 1).union(side("before", "parts", -1))
        parts = [r["_part"] for r in changed.select("_part").distinct().collect()]
        return (self._rows(parts, schema).join(changed, "_part").groupBy("version", *schema.fieldNames())
                .agg(F.sum("_sign").alias("_copies")).where("_copies <> 0"))

    def diff(self, earlier: int, later: int) -> DataFrame:
        """Distinct rows of which two versions hold a different number of copies (NULLs are equal).

        ``change`` is ``added`` if ``later`` holds more of them and ``removed``
        if it holds fewer; ``copies`` is the difference.
        """
        old, new = self._run(earlier), self._run(later)
        schema = _schema(new)
        if schema != _schema(old):
            raise ValueError(f"versions {earlier} and {later} have different columns")
        step = self.spark.createDataFrame([(later, old["parts"], new["parts"])], "version BIGINT, before ARRAY<BIGINT>, parts ARRAY<BIGINT>")
        return self._changes(step, schema).select(*schema.fieldNames(), F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"),
                                                  F.abs("_copies").alias("copies"))

    def _count_versions(self, steps: DataFrame) -> list[tuple]:
        """Rows, rows added and rows removed of each step's version."""
        fields = {f.name: f for r in steps.select("columns").distinct().collect() for f in _schema(r).fields}
        changes = (self._changes(steps, T.StructType(list(fields.values()))).groupBy("version")
                   .agg(F.sum(F.greatest("_copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("_copies"), F.lit(0))).alias("removed")))
        sizes = self._files(steps).groupBy("version").agg(F.sum("rows").alias("rows"))
        counts = steps.select("version").join(sizes, "version", "left").join(changes, "version", "left").na.fill(0)
        return [tuple(r) for r in counts.select("version", "rows", "added", "removed").collect()]

    def history(self) -> DataFrame:
        """One row per readable version: operation, rows, and rows added and
        removed against the version before, compared as bags of whole rows
        (NULLs equal).

        A version is counted by the first call after it was written.
        """
        # The oldest readable version has nothing before it, or nothing that can still be compared.
        first = F.when(F.col("version") == 0, F.array().cast("array<bigint>")).otherwise(F.col("parts"))
        steps = self._runs().withColumn("before", F.coalesce(F.lag("parts").over(Window.orderBy("version")), first))
        new = self._count_versions(steps.join(self._table("counts", _COUNTS), "version", "left_anti"))
        if new:
            self._add("counts", _COUNTS, new)
        return self._runs().select("version", "changed_at", "operation").join(self._table("counts", _COUNTS), "version")

    def _files(self, runs: DataFrame) -> DataFrame:
        """``version``, ``file``, ``size`` and ``rows`` of every data file that holds rows of ``runs``."""
        held = runs.select("version", F.explode("parts").alias("_part"))
        parts = [r["_part"] for r in held.select("_part").distinct().collect()]
        if not parts:
            return self.spark.createDataFrame([], "version BIGINT, file STRING, size BIGINT, rows BIGINT")
        files = (self._rows(parts, self.schema()).groupBy("_part", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
                 .agg(F.count(F.lit(1)).alias("rows")))
        return held.join(files, "_part").drop("_part")

    def file_profile(self) -> DataFrame:
        """Per readable version: number of data files holding rows, their bytes, and rows."""
        sums = {"num_files": F.count("file"), "size_in_bytes": F.sum("size"), "num_rows": F.sum("rows")}
        per_version = self._files(self._runs()).groupBy("version").agg(*(value.alias(name) for name, value in sums.items()))
        return self._runs().select("version").join(per_version, "version", "left").na.fill(0)

    # ------------------------------------------------------------ retention
    def expired_folders(self) -> list[str]:
        """Folders on storage whose rows belong to removed versions only.

        :meth:`vacuum` deletes folders written by the same run; those of earlier
        runs stay until the storage's owner deletes what this returns.
        """
        parts = self._table("runs", _RUNS).select(F.explode("parts").alias("part"))
        held = self._runs().select(F.explode("parts").alias("part"))
        folders = [f"{self.path}/rows/_part={r['part']}" for r in parts.distinct().join(held, "part", "left_anti").orderBy("part").collect()]
        return [folder for folder in folders if self.fs.exists(folder)]

    def vacuum(self, retain_hours: float = DEFAULT_RETAIN_HOURS, force: bool = False, now: datetime | None = None) -> DataFrame:
        """Remove versions superseded more than ``retain_hours`` ago; return the surviving ones.

        The latest version always survives.  A retention under the 7-day
        default raises unless ``force`` is set, and then nothing is removed.
        Removed versions can no longer be read; see :meth:`expired_folders` for
        their data.
        """
        if retain_hours < DEFAULT_RETAIN_HOURS and not force:
            raise ValueError(f"retention of {retain_hours} hours is under the {DEFAULT_RETAIN_HOURS}-hour "
                             "guard; pass force=True to allow it")
        cutoff = (now or datetime.now(timezone.utc)) - timedelta(hours=retain_hours)
        superseded = self._runs().select("version", F.lead("changed_at").over(Window.orderBy("version")).alias("superseded_at"))
        expired = [(r["version"],) for r in superseded.where(F.col("superseded_at") <= F.lit(cutoff)).collect()]
        if expired:
            self._add("expired", _VERSIONS, expired)
        for folder in self.expired_folders():
            part = int(folder.rsplit("=", 1)[1])
            if part in self._written:
                self.fs.delete_created(folder)
                self._written.discard(part)
        return self._runs().select("version")


def _schema(run: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(run["columns"]))


def target_file_count(total_bytes: int, target_bytes: int, current_files: int | None = None) -> int:
    """Files needed to hold ``total_bytes`` at about ``target_bytes`` each (at least 1)."""
    n = max(1, math.ceil(total_bytes / max(1, target_bytes)))
    if current_files is not None:
        n = min(n, max(1, current_files))
    return n
