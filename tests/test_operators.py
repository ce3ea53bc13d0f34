"""Operators on hand-made rows, including NULL predicates, NULL keys and repeats."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeshelf.operators import aggregates as agg
from lakeshelf.operators import mutations, quality
from lakeshelf.operators.columns import sanitize_columns


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_update_where_sees_old_row_and_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, "Ann", 10.0), (2, None, 20.0), (3, "Bo", None), (4, "Al", None)],
                               "id bigint, name string, salary double")
    out = mutations.update_where(df, F.col("name").startswith("A"),
                                 {"salary": F.col("salary") + 100, "id": F.col("id") * 10})
    assert rows(out) == [(10, "Ann", 110.0), (2, None, 20.0), (3, "Bo", None), (40, "Al", None)]
    assert out.schema == df.schema


def test_delete_where(spark):
    df = spark.createDataFrame([(1, 10.0), (2, None), (3, 90.0), (3, 90.0)], "id bigint, salary double")
    assert rows(mutations.delete_where(df, F.col("salary") < 50)) == [(2, None), (3, 90.0), (3, 90.0)]
    empty = mutations.delete_where(df)
    assert empty.count() == 0 and empty.schema == df.schema


def test_merge_insert_null_keys_and_repeats(spark):
    target = spark.createDataFrame([("B1", "T1", "CS"), ("B2", "T2", "CS")], "book_id string, title string, category string")
    source = spark.createDataFrame([("B1", "T1", "CS"), ("B1", "New", "CS"), ("B3", "T3", "CS"), ("B3", "T3", "CS"),
                                    (None, "T4", "CS"), ("B5", None, "CS"), ("B6", "T6", "cs"), ("B7", "T7", None)],
                                   "book_id string, title string, category string")
    cond = F.col("category") == "CS"
    merged = mutations.merge_insert(target, source, ["book_id", "title"], cond)
    assert rows(merged) == sorted([("B1", "T1", "CS"), ("B2", "T2", "CS"), ("B1", "New", "CS"), ("B3", "T3", "CS"),
                                   ("B3", "T3", "CS"), (None, "T4", "CS"), ("B5", None, "CS")], key=repr)
    again = mutations.merge_insert(merged, source, ["book_id", "title"], cond)
    assert again.count() - merged.count() == 2  # only the rows with a NULL key are inserted again


def test_apply_changes_rules_and_order_independence(spark):
    cat = spark.createDataFrame([("B1", "Old", 1.0), ("B2", "Keep", 2.0), ("B3", "Gone", 3.0)],
                                "book_id string, title string, price double")
    changes = [("B1", "Mid", 5.0, "UPDATE", 1), ("B1", "Late", 6.0, "update", 2), ("B3", None, None, "DELETE", 5),
               ("B3", "Back", 9.0, "UPDATE", 5), ("B4", "New", 4.0, "UPDATE", 1), ("B5", "X", 1.0, "INSERT", 1),
               ("B5", "Y", 2.0, "INSERT", 1), ("B5", "Y", 2.0, "INSERT", 1), (None, "Nope", 1.0, "INSERT", 9)]
    expected = [("B1", "Late", 6.0), ("B2", "Keep", 2.0), ("B4", "New", 4.0), ("B5", "Y", 2.0)]
    for seed in range(3):
        shuffled = changes[:]
        random.Random(seed).shuffle(shuffled)
        feed = spark.createDataFrame(shuffled, "book_id string, title string, price double, row_status string, row_time int")
        out = mutations.apply_changes(cat, feed, "book_id", "row_status", "row_time", ["title", "price"],
                                      tie_breakers=["price", "title"])
        assert rows(out) == expected


def test_duplicate_keys_reports_null_and_repeats(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), (None,), ("1 ",)], "k string")
    assert rows(quality.duplicate_keys(df, ["k"])) == sorted([("1", 2), (None, 1)], key=repr)
    clean = spark.createDataFrame([("1",), ("2",)], "k string")
    assert quality.duplicate_keys(clean, ["k"]).count() == 0


def test_orphans_exact_match(spark):
    child = spark.createDataFrame([(1, "C1"), (2, "C1 "), (3, "c1"), (4, None), (5, "C9"), (5, "C9")], "o int, c string")
    parent = spark.createDataFrame([("C1",), ("C2",)], "c string")
    assert rows(quality.orphans(child, parent, "c")) == [(2, "C1 "), (3, "c1"), (5, "C9"), (5, "C9")]


def test_expect_or_drop_counts(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), (None,)], "order_id string")
    obs = Observation("valid")
    kept = quality.expect_or_drop(df, "valid_order_number", F.col("order_id").isNotNull(), obs)
    assert kept.count() == 2
    assert obs.get == {"valid_order_number_rows": 4, "valid_order_number_dropped": 2}


def test_pivot_sum_keeps_customers_without_listed_books(spark):
    df = spark.createDataFrame([("C1", "B01", 2), ("C1", "B01", None), ("C1", "B02", None), ("C2", "B13", 1),
                                (None, "B01", 1)], "customer_id string, book_id string, quantity bigint")
    assert rows(agg.pivot_sum(df, "customer_id", "book_id", ["B01", "B02"], "quantity")) == sorted(
        [("C1", 2, None), ("C2", None, None), (None, 1, None)], key=repr)


def test_top_ranked_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3)], "k string, v bigint")
    out = agg.top_ranked(df, F.col("v").desc(), 2)
    assert rows(out) == [("a", 5, 1), ("b", 5, 1)]
    assert rows(agg.top_ranked(df, F.col("v").desc(), 3)) == [("a", 5, 1), ("b", 5, 1), ("c", 4, 3)]


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`customer id` int, `count of orders` int")
    assert sanitize_columns(df).columns == ["customer_id", "count_of_orders"]
    with pytest.raises(ValueError):
        sanitize_columns(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_prefix_max_before_matches_a_running_max(spark, ranges):
    values = [(f"f{i:03d}", (i * 37) % 23 if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(values, "k string, v bigint")
    got = {r.k: r.prior for r in agg.prefix_max_before(df, "k", "v", "prior", ranges).collect()}
    best, expected = None, {}
    for k, v in sorted(values):
        expected[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_prefix_max_without_exchange_reuse_and_with_more_columns(spark):
    df = spark.range(10_000).select(F.format_string("%05d", "id").alias("k"), F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"), F.lit("x").alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = sorted(agg.prefix_max_before(df, "k", "v", "prior").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    most = None
    for row in rows:
        assert row.prior == most
        most = row.v if most is None else max(most, row.v)
