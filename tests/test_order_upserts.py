"""Orders sent again replace their earlier copy, whatever the batches, restarts and crashes. The order lines are made up."""

import json

import pytest

from lakeshelf.plans import order_upserts
from lakeshelf.plans.author_sales import AuthorSales
from lakeshelf.plans.order_upserts import UpsertedOrders
from tests.helpers import frame, scratch


def write(folder, name, *records):
    (folder / name).write_text("\n".join(r if isinstance(r, str) else json.dumps(r) for r in records))


def sent(order_id, quantity, **fields):
    return {"order_id": order_id, "quantity": quantity, "books": [{"book_id": "B1", "quantity": quantity, "subtotal": 10}], **fields}


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "json"
    folder.mkdir()
    write(folder, "a.json", sent("1", 1, total=5), sent("1", 2, total=6), sent("2", 1), sent(None, 7), "cut off {")
    return folder


def rows(df):
    return sorted(((r.file_name, r.line_no, r.order_id, r.quantity, r.total) for r in df.collect()), key=str)


FIRST = [("a.json", 2, "1", 2, 6), ("a.json", 3, "2", 1, None), ("a.json", 4, None, 7, None)]
THEN = [("a.json", 3, "2", 1, None), ("a.json", 4, None, 7, None), ("b.json", 1, "1", 9, None), ("b.json", 2, None, 7, None)]


def test_a_later_delivery_replaces_the_order_whole(spark, files):
    job = UpsertedOrders.create(spark, scratch())
    assert rows(job.refresh(files.as_uri())) == FIRST
    write(files, "b.json", sent("1", 9), sent(None, 7), "")
    write(files, "0.json", sent("2", 4))
    assert rows(job.refresh(files.as_uri())) == THEN == rows(job.refresh(files.as_uri()))
    bad = spark.table(job.quarantine)
    assert sorted((r.file_name, r.line_no, r.line) for r in bad.collect()) == [("a.json", 5, "cut off {")]


def test_a_batch_repeated_after_a_crash_changes_nothing(spark, files, monkeypatch):
    job = UpsertedOrders.create(spark, scratch())
    job.refresh(files.as_uri())
    write(files, "b.json", sent("1", 9), sent(None, 7))
    with monkeypatch.context() as crashing:
        written = order_upserts.write_batch

        def crash(batch, table, batch_id):
            written(batch, table, batch_id)
            if table == job.deliveries:
                raise RuntimeError("lost the driver after writing")
        crashing.setattr(order_upserts, "write_batch", crash)
        with pytest.raises(Exception, match="lost the driver"):
            job.refresh(files.as_uri())
    assert rows(job.refresh(files.as_uri())) == THEN


def test_files_one_by_one_give_the_same_table(spark, files):
    write(files, "b.json", sent("1", 9), sent(None, 7))
    assert rows(UpsertedOrders.create(spark, scratch()).refresh(files.as_uri(), max_files_per_trigger=1)) == THEN


def test_reading_the_orders_moves_no_rows_between_tasks(spark, files):
    """Copies of an order share a bucket."""
    plan = UpsertedOrders.create(spark, scratch()).refresh(files.as_uri())._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_author_sales_of_a_rerun_stay_the_same(spark, files):
    catalog = frame(spark, "book_catalog", [("B1", "t", "Ann", "c", 1.0), ("B2", "t", "Ann", "c", 1.0), ("B3", "t", None, "c", 1.0)])
    changes = spark.createDataFrame([("B3", None, None, None, None, "DELETE", None)], catalog.schema.simpleString()[7:-1].replace(":", " ") + ", row_status string, row_time timestamp")
    job = AuthorSales.create(spark, scratch())
    assert [tuple(r) for r in job.refresh(files.as_uri(), catalog, changes).collect()] == [("Ann", 2, 10, 30)]
    write(files, "b.json", sent("1", 9))
    for _ in range(2):
        assert [tuple(r) for r in job.refresh(files.as_uri(), catalog, changes).collect()] == [("Ann", 2, 17, 30)]
