"""Versions of books and list prices at the time of an order, on small made-up tables."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators.aggregates import next_in_group
from lakeshelf.operators.lookup import as_of_join
from lakeshelf.plans import book_versions
from tests.compare import bag
from tests.helpers import data_dir, line, order

FEED = "book_id string, title string, author string, category string, price double, row_status string, row_time timestamp"


def at(second, micros=0):
    return datetime.fromtimestamp(1_700_000_000 + second, timezone.utc).replace(microsecond=micros)


def change(book, second, price, status="UPDATE", title="t"):
    return (book, title, None, None, price, status, at(second))


CHANGES = [change("B1", 10, 12.0), change("B1", 10, 12.0), change("B1", 10, 11.0), change("B1", 20, None, "delete", None), change("B1", 20, 99.0),
           change("B1", 30, 14.0, "INSERT"), change("B1", 40, None), change("B2", 5, 7.0), (None, "t", None, None, 1.0, "INSERT", at(1)),
           change("B3", 50, None, "DELETE", None)]


@pytest.fixture(scope="module")
def folder(spark):
    catalog = [("B1", "one", "a", "c", 10.0), ("B3", "three", "a", "c", 30.0)]
    times = [9, 10, 19, 20, 29, 30, 39, 40, 10**6, -10**9]
    orders = [order(f"{t}", 1_700_000_000 + t, "C1", 1, 1, [line("B1", 1, 1)]) for t in times]
    orders += [order("x", None, "C1", 1, 1, [line("B1", 1, 1), line(None, 1, 1), line("B2", None, 1), None])]
    return data_dir(spark, book_catalog=catalog, book_orders=orders, book_changes=spark.createDataFrame(CHANGES, FEED))


def test_versions_end_where_the_next_change_begins(spark, folder):
    seconds = lambda c: F.unix_seconds(c) - 1_700_000_000
    rows = book_versions.books_history(spark, folder).select("book_id", "price", seconds("valid_from"), seconds("valid_to")).collect()
    assert bag(rows) == bag([("B1", 10.0, None, 10), ("B1", 12.0, 10, 20), ("B1", 14.0, 30, 40), ("B1", None, 40, None), ("B2", 7.0, 5, None), ("B3", 30.0, None, 50)])


def test_orders_on_a_boundary_get_the_new_price(spark, folder):
    """Prices 10, 12, 12, then none while deleted, 14, 14, and none when the price is NULL."""
    rows = {(r.book_id, str(r.month)): r for r in book_versions.sales_at_list_price(spark, folder).collect()}
    november = rows["B1", "2023-11-01"]
    assert (november.copies, november.revenue, november.list_value, november.unpriced_lines) == (5, 5, 10.0 + 12 + 12 + 14 + 14, 4)
    assert rows["B1", "1992-03-08"[:8] + "01"].list_value == 10.0
    assert (rows["B1", "None"].copies, rows["B1", "None"].unpriced_lines) == (None, 1)
    assert sum((r.copies or 0) + r.unpriced_lines for r in rows.values()) == 14


def test_boundary_between_two_seconds(spark):
    lines = spark.createDataFrame([("B1", 1, 1, 1_700_000_000 + t) for t in (9, 10, 11)], "book_id string, quantity long, subtotal long, order_timestamp long")
    versions = spark.createDataFrame([("B1", 1.0, None, at(10, 1)), ("B1", 5.0, at(10, 1), None)], "book_id string, price double, valid_from timestamp, valid_to timestamp")
    assert [r.list_value for r in book_versions.sales_by_list_price(lines, versions).collect()] == [7.0]


@pytest.mark.parametrize("slots", [1, 7, 64])
def test_as_of_join_equals_comparing_all_pairs(spark, slots):
    """One key has a third of the facts and most of the versions."""
    bounds = {"hot": list(range(0, 3000, 7)), "rare": [500, 501, 2**62], "open": []}
    versions = [(k, a, b, f"{k}{a}") for k, times in bounds.items() for a, b in zip([None, *times], [*times, None])]
    facts = [("hot", t * 3) for t in range(-20, 1100)] + [(k, t) for k in ("rare", "open", "none", None) for t in (-2**62, 499, 500, 501, 2**62, None)]
    want = [(k, t, next((v for n, a, b, v in versions if n == k and t is not None and (a is None or a <= t) and (b is None or t < b)), None)) for k, t in facts]
    joined = as_of_join(spark.createDataFrame(facts, "k string, t long"), spark.createDataFrame(versions, "k string, since long, until long, v string"),
                        "k", "t", "since", "until", slots)
    assert bag(joined.collect()) == bag(want)


@pytest.mark.parametrize("ranges", [1, 5])
def test_next_in_group_across_ranges(spark, ranges):
    """Groups that span several ranges, lie in one, or have a NULL name."""
    rows = [("hot", k) for k in range(200)] + [("hot", None), ("z", 1), ("z", 5), ("a", 3), (None, 1), (None, 2)]
    after = lambda g, o: min((x for h, x in rows if h == g and x is not None and (o is None or x > o)), default=None)
    found = next_in_group(spark.createDataFrame(rows, "g string, o long"), "g", "o", "next", ranges)
    assert bag(found.select("g", "o", "next").collect()) == bag([(g, o, after(g, o)) for g, o in rows])
