"""The employee table through numbered versions: update, delete, restore, layout, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.mutations import delete_where, update_where
from lakeshelf.plans.layout import cluster
from lakeshelf.plans.snapshots import DEFAULT_RETAIN_HOURS, VersionedTable, VersionNotFound
from lakeshelf.schemas import STAFF
from lakeshelf.session import FileSystem, create_work_database, new_work_dir, read_input
from lakeshelf.sources import tables

STAFF_DDL = "id BIGINT, name STRING, salary DOUBLE"


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staff")


def raise_salary(df: DataFrame, prefix: str = "A", amount: float = 100.0) -> DataFrame:
    """Add ``amount`` to the salary where the name starts with ``prefix`` (case-sensitive)."""
    return update_where(df, F.col("name").startswith(prefix), {"salary": F.col("salary") + F.lit(amount)})


def new_staff_table(spark: SparkSession, data_dir: str, path: str | None = None) -> VersionedTable:
    """Version 0: created empty; version 1: all staff rows inserted."""
    table = VersionedTable.create(spark, path or new_work_dir(spark, "staff"), STAFF)
    table.append(staff(spark, data_dir), "WRITE")
    return table


def staff_versions(spark: SparkSession, data_dir: str, path: str | None = None, through: int = 5) -> VersionedTable:
    """Run the employee table through versions 0 to ``through``.

    0 create, 1 insert, 2 raise names starting with 'A', 3 delete every row,
    4 restore version 2, 5 compact and cluster by id.
    """
    table = new_staff_table(spark, data_dir, path)
    steps = [
        lambda: table.overwrite(raise_salary(table.read()), "UPDATE"),
        lambda: table.overwrite(delete_where(table.read()), "DELETE"),
        lambda: table.restore(2),
        lambda: cluster(table, ["id"]),
    ]
    for version, step in enumerate(steps, start=2):
        if version > through:
            break
        step()
    return table


def staff_version_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions 0-5, then the retention guard: 0 hours is refused, forced it keeps only version 5."""
    table = staff_versions(spark, data_dir)
    try:
        table.vacuum(retain_hours=0)
    except ValueError:
        pass
    else:
        raise AssertionError("retention under 7 days was not refused")
    table.vacuum(retain_hours=0, force=True)
    try:
        table.read(1)
    except VersionNotFound:
        pass
    else:
        raise AssertionError("an expired version was still readable")
    return table.read()


def staff_salary_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise salaries by 100 for names starting with 'A', written as the next version."""
    table = new_staff_table(spark, data_dir)
    table.overwrite(raise_salary(table.read()), "UPDATE")
    return table.read()


def staff_delete_where(spark: SparkSession, data_dir: str, predicate: Column | None = None) -> DataFrame:
    """Delete rows where the predicate is true (default ``salary < 50000``), as the next version."""
    predicate = predicate if predicate is not None else F.col("salary") < 50000
    table = new_staff_table(spark, data_dir)
    table.overwrite(delete_where(table.read(), predicate), "DELETE")
    return table.read()


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """The employee table as it was at ``version``."""
    return staff_versions(spark, data_dir).read(version)


def snapshot_diff(spark: SparkSession, data_dir: str, earlier: int = 1, later: int = 2) -> DataFrame:
    """Rows that the employee table gained or lost between two versions, with the number of copies."""
    return staff_versions(spark, data_dir, through=max(earlier, later, 2)).diff(earlier, later)


def snapshot_restore(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Restore ``version`` after versions 0-3, recorded as version 4."""
    table = staff_versions(spark, data_dir, through=3)
    table.restore(version)
    return table.read()


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions 0-5 with operation, rows, and rows added and removed."""
    return staff_versions(spark, data_dir).history()


def table_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and rows behind each version 0-5."""
    return staff_versions(spark, data_dir).file_profile()


def vacuum_old_versions(spark: SparkSession, data_dir: str, retain_hours: float = DEFAULT_RETAIN_HOURS,
                        force: bool = False) -> DataFrame:
    """Versions surviving retention right after the scenario."""
    return staff_versions(spark, data_dir).vacuum(retain_hours=retain_hours, force=force)


def cluster_by_key(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("id",)) -> DataFrame:
    """Rewrite the employee table clustered by ``columns``."""
    table = new_staff_table(spark, data_dir)
    cluster(table, list(columns))
    return table.read()


def staff_managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a declared managed table, load the staff rows, read them back, and drop it.

    The read-back rows are checkpointed to the shared folder before the drop,
    because dropping a managed table deletes its files.
    """
    work = new_work_dir(spark, "staff-managed")
    db = create_work_database(spark, work)
    name = f"{db}.employees"
    tables.create_declared_table(spark, name, STAFF_DDL)
    tables.create_declared_table(spark, name, STAFF_DDL)
    tables.insert_append(staff(spark, data_dir), name)
    location = tables.table_location(spark, name)
    rows = spark.table(name).checkpoint(eager=True)
    spark.sql(f"DROP TABLE {name}")
    if FileSystem(spark, location).exists(location):
        raise RuntimeError(f"dropping managed table {name} left files at {location}")
    return rows


# Expected results as SQL (DuckDB dialect, input tables as views by name).

STAFF_SQL = "SELECT id, name, salary FROM staff"

RAISED_STAFF_SQL = """
SELECT id, name, CASE WHEN starts_with(name, 'A') THEN salary + 100 ELSE salary END AS salary FROM staff
"""

STAFF_CHANGED_BY_RAISE_SQL = f"""
SELECT id, name, salary, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM (SELECT *, 1 AS n FROM ({RAISED_STAFF_SQL}) UNION ALL SELECT *, -1 AS n FROM staff)
GROUP BY id, name, salary HAVING sum(n) <> 0
"""

STAFF_AFTER_DELETE_SQL = "SELECT id, name, salary FROM staff WHERE NOT coalesce(salary < 50000, false)"

SURVIVING_VERSIONS_SQL = "SELECT CAST(v AS BIGINT) AS version FROM range(6) t(v)"
