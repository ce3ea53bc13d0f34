"""Orders wait for their customer, whatever the order of deliveries and after crashes. All rows are made up."""

import pytest

from lakeshelf.plans import late_customers
from lakeshelf.plans.late_customers import PatientOrders
from tests.helpers import frame, order, scratch


def deliver(spark, folder, *orders):
    frame(spark, "book_orders", list(orders)).coalesce(1).write.mode("append").parquet(folder)


def known(spark, *ids):
    return frame(spark, "customer_feed", [(i, None, f'{{"first_name":"F{i}"}}', None) for i in ids])


def rows(df):
    return sorted(((r.order_id, r.f_name, r.waiting) for r in df.collect()), key=str)


@pytest.fixture
def job(spark):
    job, folder = PatientOrders.create(spark, scratch()), f"{scratch()}/orders"
    deliver(spark, folder, order("1", 0, "A", 1, 1, []), order("2", 0, "B", 1, 1, []), order("2", 0, "B", 1, 1, []),
            order("3", None, None, 1, 1, None), order("4", 0, "B", 0, 1, []), order("5", 0, "C", 1, 1, []))
    assert rows(job.refresh(folder, known(spark, "A"))) == [("1", "FA", False), ("2", None, True), ("2", None, True), ("3", None, True), ("5", None, True)]
    return job, folder


THEN = [("1", "FA", False), ("2", "FB", False), ("2", "FB", False), ("3", None, True), ("5", None, True)]


def test_orders_move_once_when_their_customer_arrives(spark, job):
    job, folder = job
    for _ in range(2):
        assert rows(job.refresh(folder, known(spark, "A", "B"))) == THEN
    deliver(spark, folder, order("6", 0, "B", 1, 1, []), order("7", 0, "C", 1, 1, []))
    assert rows(job.refresh(folder, known(spark, "A", "B"))) == THEN + [("6", "FB", False), ("7", None, True)]
    moved = [(*r[:1], "FC", False) if r[0] in "57" else r for r in THEN + [("6", "FB", False), ("7", None, True)]]
    assert rows(job.refresh(folder, known(spark, "A", "B", "C"))) == moved


def test_a_customer_who_left_has_new_orders_waiting(spark, job):
    job, folder = job
    job.refresh(folder, known(spark, "A", "B"))
    deliver(spark, folder, order("6", 0, "B", 1, 1, []))
    assert rows(job.refresh(folder, known(spark, "A"))) == THEN + [("6", None, True)]
    assert rows(job.refresh(folder, known(spark, "A", "B"))) == THEN + [("6", "FB", False)]


@pytest.mark.parametrize("lost_after", ["orders_silver", "customer_arrivals"])
def test_a_move_cut_short_is_finished(spark, job, monkeypatch, lost_after):
    job, folder = job
    written = late_customers.write_batch

    def crash(batch, table, batch_id):
        written(batch, table, batch_id)
        if table.endswith(lost_after):
            raise RuntimeError("lost the driver after writing")
    with monkeypatch.context() as crashing:
        crashing.setattr(late_customers, "write_batch", crash)
        with pytest.raises(RuntimeError, match="lost the driver"):
            job.welcome_customers(known(spark, "A", "B"))
    assert rows(job.refresh(folder, known(spark, "A", "B"))) == THEN
