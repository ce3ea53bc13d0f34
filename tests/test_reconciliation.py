"""Layers that disagree are noticed, on small made-up orders."""

import pytest

from lakeshelf.plans.multi_hop import MultiHop
from lakeshelf.plans.reconciliation import LayersDisagree, reconcile
from lakeshelf.streaming.runner import write_batch
from tests.compare import bag
from tests.helpers import frame, order, scratch


def test_a_row_missing_from_silver_is_noticed(spark):
    orders = [order("1", 0, "C1", 2, 5, []), order("1", 0, "C1", 2, 5, []), order("2", 86400, "C1", 3, 5, []), order("3", 0, "C1", 0, 5, []),
              order("4", 0, "?", 4, 5, []), order("5", None, None, None, 5, []), order("6", None, "C1", 1, 5, [])]
    customers = frame(spark, "customer_feed", [("C1", None, None, None)])
    work = scratch()
    frame(spark, "book_orders", orders).coalesce(1).write.parquet(f"{work}/orders")
    pipeline = MultiHop.create(spark, f"{work}/pipeline")
    pipeline.refresh(f"{work}/orders", customers)
    found = reconcile(pipeline, customers, f"{work}/first")
    assert bag((str(r.order_date), *r[1:]) for r in found.collect()) == bag([
        ("1970-01-01", "kept", 2, 4), ("1970-01-02", "kept", 1, 3), ("1970-01-01", "no positive quantity", 1, 0), ("1970-01-01", "unknown customer", 1, 4),
        ("None", "unknown customer", 1, None), ("None", "kept", 1, 1)])

    silver = spark.table(pipeline.silver).drop("batch_id")
    rows = [r for r in silver.collect() if r.order_id != "2"]
    write_batch(spark.createDataFrame(rows, silver.schema), pipeline.silver, 0)
    with pytest.raises(LayersDisagree, match="1970-01-02: 1 kept_rows, 0 silver_rows, 3 kept_books, 3 gold_books"):
        reconcile(pipeline, customers, f"{work}/second")
