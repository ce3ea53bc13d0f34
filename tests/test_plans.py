"""Physical-plan properties: pushdown, pruning, broadcast by size, partial limits, shuffle counts."""

import re

from lakeshelf.plans import customers, declared, orders
from tests.compare import bag, spark_rows
from tests.helpers import data_dir, order


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_numeric_order_lookup_reaches_the_scan(spark, sf001):
    text = formatted(orders.order_first_book(spark, sf001))
    assert "StringEndsWith(order_id,1000)" in text


def test_catalog_is_broadcast_by_its_size(spark, sf001):
    assert "BroadcastHashJoin" in plan(orders.category_daily_books(spark, sf001))
    assert "BroadcastHashJoin" in plan(orders.order_lines_with_books(spark, sf001))


def test_top_k_limits_each_partition_before_the_exchange(spark, sf001):
    text = plan(orders.top_books_by_copies(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_pivot_is_one_aggregation(spark, sf001):
    rows = orders.customer_book_pivot_rows(orders.orders(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan(rows))) == 1


def test_baskets_read_only_the_book_id_field(spark, sf001):
    text = formatted(orders.customer_order_sets(spark, sf001))
    assert "books:array<struct<book_id:string>>" in text


def test_monthly_sales_aggregate_before_the_customer_join(spark, sf001):
    tree = formatted(orders.country_monthly_sales(spark, sf001)).split("\n\n")[0]
    join_at = tree.index("Join")
    # Below the join in the tree: the per-customer, per-month aggregation of the orders.
    assert "HashAggregate" in tree[join_at:]


def test_profile_fields_prune_to_the_profile(spark):
    d = data_dir(spark, customer_feed=[("C1", "a@b.com", '{"first_name":"A"}', None)])
    text = formatted(customers.customer_profile_fields(spark, d))
    assert "ReadSchema: struct<customer_id:string,profile:string>" in text


def test_country_books_are_not_grouped_again_after_the_customer_join(spark):
    ann, chen = '{"first_name":"Ann","address":{"country":"China"}}', '{"first_name":"Chen"}'
    people = [("C1", None, ann, None), ("C1", "a@b.com", ann, None), ("C1", None, chen, None), ("C2", None, None, None), (None, None, ann, None)]
    sold = [order("1", 10, "C1", 2, 0, []), order("2", 20, "C1", 3, 0, []), order("3", 90_000, "C1", None, 0, []),
            order("4", None, "C2", 4, 0, []), order("5", 10, None, 5, 0, []), order("6", 10, "C9", 6, 0, []), order(None, 10, "C1", 7, 0, [])]
    d = data_dir(spark, customer_feed=people, book_orders=sold)
    report = declared.all_country_daily_books(spark, d)
    tree = formatted(report).split("\n\n")[0]
    assert "Aggregate" not in tree[:tree.index("Join")]
    cleaned = declared.clean_orders(spark.read.parquet(f"{d}/book_orders.parquet"), spark.read.parquet(f"{d}/customer_feed.parquet"))
    assert bag(spark_rows(report)) == bag(spark_rows(declared.daily_books_by_country(cleaned)))
