"""Versioned tables: time travel, restore, history, file layout and retention."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshelf.plans import erasure, layout, staff
from lakeshelf.plans.snapshots import VersionedTable, VersionNotFound
from lakeshelf.schemas import STAFF
from lakeshelf.sources.tables import SchemaMismatch
from tests.helpers import data_dir, scratch

# Made-up employees: names with a leading space, lower case, 'Å', NULL name and salary, a repeat.
EMPLOYEES = [(1, "Adam", 100.0), (2, "Bea", 200.0), (3, " Amy", 300.0), (4, "amos", 400.0), (5, "Åsa", 500.0),
             (6, None, 600.0), (7, "Ali", None), (8, "Ava", 800.0), (8, "Ava", 800.0)]


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def staff_dir(spark):
    return data_dir(spark, staff=EMPLOYEES)


@pytest.fixture(scope="module")
def scenario(spark, staff_dir):
    return staff.staff_versions(spark, staff_dir, f"{scratch()}/staff")


RAISED = sorted([(1, "Adam", 200.0), (2, "Bea", 200.0), (3, " Amy", 300.0), (4, "amos", 400.0), (5, "Åsa", 500.0),
                 (6, None, 600.0), (7, "Ali", None), (8, "Ava", 900.0), (8, "Ava", 900.0)], key=repr)


def test_versions_read_back(scenario):
    assert scenario.versions() == [0, 1, 2, 3, 4, 5]
    assert bag(scenario.read(0)) == [] and scenario.read(0).schema == STAFF
    assert bag(scenario.read(1)) == sorted(EMPLOYEES, key=repr)
    assert bag(scenario.read(2)) == RAISED
    assert bag(scenario.read(3)) == [] and scenario.read(3).columns == ["id", "name", "salary"]
    assert bag(scenario.read(4)) == RAISED
    assert bag(scenario.read()) == RAISED
    with pytest.raises(VersionNotFound):
        scenario.read(42)


def test_history(scenario):
    h = {r.version: r for r in scenario.history().collect()}
    assert [h[v].operation for v in range(6)] == ["CREATE TABLE", "WRITE", "UPDATE", "DELETE", "RESTORE", "OPTIMIZE"]
    assert [h[v].num_rows for v in range(6)] == [0, 9, 9, 0, 9, 9]
    # The raise changes Adam and both Ava rows; Ali's NULL salary does not change.
    assert [(h[v].rows_added, h[v].rows_removed) for v in range(6)] == [(0, 0), (9, 0), (3, 3), (0, 9), (9, 0), (0, 0)]
    times = [h[v].changed_at for v in range(6)]
    assert times == sorted(times) and len(set(times)) == 6


def test_history_counts_a_version_once(spark, tmp_path, monkeypatch):
    rows = spark.range(3)
    VersionedTable.create_as(spark, f"{tmp_path}/t", rows).history()
    table = VersionedTable(spark, f"{tmp_path}/t")
    table.append(rows)
    counted = []
    count = VersionedTable._count_versions
    monkeypatch.setattr(VersionedTable, "_count_versions", lambda self, new: counted.extend(r.version for r in new.collect()) or count(self, new))
    for _ in range(2):
        got = sorted((r.version, r.num_rows, r.rows_added, r.rows_removed) for r in table.history().collect())
        assert got == [(0, 3, 3, 0), (1, 6, 3, 0)]
    assert counted == [1]


def test_file_profile(scenario):
    p = {r.version: r for r in scenario.file_profile().collect()}
    assert [p[v].num_rows for v in range(6)] == [0, 9, 9, 0, 9, 9]
    for v in (1, 2, 4, 5):
        assert p[v].num_files >= 1 and p[v].size_in_bytes > 0
    assert p[5].num_files <= p[4].num_files


def test_retention_guard_and_expiry(spark, staff_dir):
    table = staff.staff_versions(spark, staff_dir, f"{scratch()}/staff")
    assert bag(table.vacuum()) == [(v,) for v in range(6)]
    with pytest.raises(ValueError):
        table.vacuum(retain_hours=0)
    assert table.versions() == [0, 1, 2, 3, 4, 5]
    assert bag(table.vacuum(retain_hours=0, force=True)) == [(5,)]
    with pytest.raises(VersionNotFound):
        table.read(1)
    assert bag(table.read()) == RAISED


def test_vacuum_keeps_recently_superseded(spark, staff_dir):
    table = staff.staff_versions(spark, staff_dir, f"{scratch()}/staff", through=2)
    later = datetime.now(timezone.utc) + timedelta(hours=200)
    assert bag(table.vacuum(retain_hours=168, now=later)) == [(2,)]


def test_restore_is_a_new_version_and_leaves_old_ones(spark, staff_dir):
    table = staff.staff_versions(spark, staff_dir, f"{scratch()}/staff", through=3)
    assert table.restore(1) == 4
    assert bag(table.read()) == sorted(EMPLOYEES, key=repr)
    assert bag(table.read(2)) == RAISED and bag(table.read(3)) == []


def test_delete_all_keeps_schema(spark, staff_dir):
    table = staff.new_staff_table(spark, staff_dir, f"{scratch()}/staff")
    assert table.delete_all() == 2
    assert bag(table.read()) == [] and table.read().schema == STAFF
    assert bag(table.read(1)) == sorted(EMPLOYEES, key=repr)


def test_schema_enforced_on_write(spark, staff_dir):
    table = staff.new_staff_table(spark, staff_dir, f"{scratch()}/staff")
    with pytest.raises(SchemaMismatch):
        table.overwrite(table.read().withColumn("extra", F.lit(1)))
    assert table.latest_version() == 1


def test_cluster_gives_disjoint_file_ranges(spark):
    rows = [(i * 7919 % 1000, f"n{i}", float(i)) for i in range(1000)] + [(None, "x", 1.0)] * 3
    table = VersionedTable.create(spark, f"{scratch()}/t", STAFF)
    table.append(spark.createDataFrame(rows, STAFF).repartition(5))
    layout.cluster(table, ["id"], num_files=4)
    ranges = (table.read().groupBy(F.col("_metadata.file_path").alias("f"))
              .agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.sum(F.col("id").isNull().cast("int")).alias("nulls"))
              .collect())
    assert len(ranges) >= 2
    spans = sorted((r.lo, r.hi) for r in ranges if r.lo is not None)
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi <= lo
    assert sum(1 for r in ranges if r.nulls) == 1
    assert table.read().count() == 1003


def test_zorder_cluster_keeps_rows(spark):
    rows = [(i, f"n{i}", float(i % 37)) for i in range(500)]
    table = VersionedTable.create(spark, f"{scratch()}/t", STAFF)
    table.append(spark.createDataFrame(rows, STAFF))
    layout.cluster(table, ["id", "salary"], num_files=3)
    assert bag(table.read()) == sorted(rows, key=repr)


def test_compact_reduces_files(spark):
    rows = [(i, f"n{i}", float(i)) for i in range(2000)]
    table = VersionedTable.create(spark, f"{scratch()}/t", STAFF)
    table.append(spark.createDataFrame(rows, STAFF).repartition(8), max_records_per_file=100)
    before = len(table.data_files())
    total = sum(s for _, s in table.data_files())
    layout.compact(table, target_bytes=total // 3)
    after = len(table.data_files())
    assert before >= 20 and after <= min(before, -(-total // (total // 3)) + 1)
    assert bag(table.read()) == sorted(rows, key=repr)
    assert [r.operation for r in table.history().orderBy("version").collect()][-1] == "OPTIMIZE"


def test_zorder_files_cover_small_boxes(spark):
    # A 64 x 64 grid of (id, salary) keys, written in a scattered order.
    rows = [(x, f"n{x}-{y}", float(y)) for x in range(64) for y in range(64)]
    table = VersionedTable.create(spark, f"{scratch()}/t", STAFF)
    table.append(spark.createDataFrame(rows, STAFF).repartition(8))
    layout.cluster(table, ["id", "salary"], num_files=16)
    boxes = (table.read().groupBy(F.col("_metadata.file_path"))
             .agg(((F.max("id") - F.min("id") + 1) * (F.max("salary") - F.min("salary") + 1)).alias("area"))
             .collect())
    assert len(boxes) == 16
    mean_share = sum(b.area for b in boxes) / len(boxes) / (64 * 64)
    assert mean_share < 0.25  # a scattered layout would give each file nearly the whole grid
    assert bag(table.read()) == sorted(rows, key=repr)


def test_diff_counts_copies_of_whole_rows(scenario):
    """Repeated rows and NULLs; a restored version differs in nothing."""
    raised = [(1, "Adam", 100.0, "removed", 1), (1, "Adam", 200.0, "added", 1), (8, "Ava", 800.0, "removed", 2), (8, "Ava", 900.0, "added", 2)]
    assert bag(scenario.diff(1, 2)) == sorted(raised, key=repr)
    swapped = {"added": "removed", "removed": "added"}
    assert bag(scenario.diff(2, 1)) == sorted(((*r[:3], swapped[r[3]], r[4]) for r in raised), key=repr)
    assert bag(scenario.diff(2, 5)) == bag(scenario.diff(0, 3)) == []
    assert sum(r.copies for r in scenario.diff(3, 4).collect()) == 9


def test_diff_of_unknown_and_removed_versions_raises(spark, staff_dir):
    table = staff.staff_versions(spark, staff_dir, f"{scratch()}/staff", through=3)
    with pytest.raises(VersionNotFound):
        table.diff(1, 9)
    table.vacuum(retain_hours=0, force=True)
    with pytest.raises(VersionNotFound):
        table.diff(1, 3)


def test_vacuum_deletes_the_rows_of_removed_versions(spark, staff_dir):
    table = staff.staff_versions(spark, staff_dir, f"{scratch()}/staff")
    table.vacuum(retain_hours=0, force=True)
    assert bag(spark.read.parquet(f"{table.path}/rows").drop("_part")) == RAISED and table.expired_folders() == []


# Made-up orders of three customers, one written in several ways.
ERASED = [" c00000017", "C00000017", "C00000017 "]
KEPT = ["C0000001", "C000000170", "\tC00000017", None, None]


def test_erasing_a_customer_leaves_no_row_in_any_file(spark):
    table = VersionedTable.create_as(spark, f"{scratch()}/t", spark.createDataFrame([(c, 1) for c in ERASED + KEPT], "customer_id string, n int"))
    table.append(spark.createDataFrame([("other", 2)], "customer_id string, n int"))
    kept = bag(spark.createDataFrame([(c, 1) for c in KEPT] + [("other", 2)], "customer_id string, n int"))
    for _ in range(2):
        erasure.erase_customer(table, "C00000017")
        assert bag(table.read()) == bag(spark.read.parquet(f"{table.path}/rows").drop("_part")) == kept
        with pytest.raises(VersionNotFound):
            table.read(1)


def test_erasing_names_the_rows_that_an_earlier_run_wrote(spark):
    path = f"{scratch()}/t"
    VersionedTable.create_as(spark, path, spark.createDataFrame([("C1", 1), ("C2", 1)], "customer_id string, n int"))
    with pytest.raises(erasure.RowsRemain, match="_part="):
        erasure.erase_customer(VersionedTable(spark, path), "C1")
    assert bag(VersionedTable(spark, path).read()) == [("C2", 1)]


def test_compacted_files_can_be_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROW_GROUP_BYTES", 1 << 16)
    rows = spark.range(100_000).selectExpr("id", "sha2(string(id), 256) AS name")
    table = VersionedTable.create_as(spark, f"{scratch()}/t", rows.repartition(4))
    layout.compact(table)
    (path, _), = table.data_files()
    assert pq.ParquetFile(path.removeprefix("file:")).num_row_groups > 4
    assert table.read().exceptAll(rows).count() == 0 and table.read().count() == 100_000
