"""Set-valued and approximate order reports against brute-force Python answers."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lakeshelf.plans import orders
from tests.helpers import data_dir, line


def key(v):
    """Sort key for nested values with NULLs first, as Spark sorts arrays."""
    if v is None:
        return (0,)
    if isinstance(v, (list, tuple)):
        return (1, tuple(key(x) for x in v))
    return (1, v)


def brute_force_sets(rows):
    orders_set, baskets, books = defaultdict(set), defaultdict(set), defaultdict(set)
    groups = set()
    for r in rows:
        c = r["customer_id"]
        groups.add(c)
        if r["order_id"] is not None:
            orders_set[c].add(r["order_id"])
        if r["books"] is not None:
            basket = tuple(None if b is None else b["book_id"] for b in r["books"])
            baskets[c].add(basket)
            books[c].update(basket)
    return {c: (sorted(orders_set[c], key=key), sorted(baskets[c], key=key), sorted(books[c], key=key)) for c in groups}


def canon(value):
    return sorted((tuple(x) if isinstance(x, list) else x for x in value), key=key)


# Made-up orders: the same basket twice, a basket with a NULL line, a NULL book id, empty and NULL arrays.
SMALL = [("1", 1, "C1", 1, 1, [line("B1", 1, 1), line("B2", 1, 1)]), ("2", 1, "C1", 1, 1, [line("B1", 1, 1), line("B2", 1, 1)]),
         ("3", 1, "C1", 1, 1, [line("B2", 1, 1), line("B1", 1, 1)]), (None, 1, "C1", 1, 1, [None, line(None, 1, 1)]),
         ("4", 1, "C2", 1, 1, []), ("5", 1, "C3", 1, 1, None), ("5", 1, None, 1, 1, [line("B9", 1, 1)])]


@pytest.mark.parametrize("source", ["small", "odd"])
def test_customer_sets_match_brute_force(spark, odd, source):
    folder = data_dir(spark, book_orders=SMALL) if source == "small" else odd
    rows = pq.read_table(f"{folder}/book_orders.parquet").to_pylist()
    expected = brute_force_sets(rows)
    got_sets = {r.customer_id: r for r in orders.customer_order_sets(spark, folder).collect()}
    got_unique = {r.customer_id: r for r in orders.customer_unique_books(spark, folder).collect()}
    assert set(got_sets) == set(expected) == set(got_unique)
    for c, (order_ids, baskets, books) in expected.items():
        assert canon(got_sets[c].orders_set) == order_ids
        assert canon(got_sets[c].books_set) == baskets
        assert canon(got_unique[c].before_flatten) == baskets
        assert canon(got_unique[c].after_flatten) == books


def test_small_sets_by_hand(spark):
    folder = data_dir(spark, book_orders=SMALL)
    got = {r.customer_id: r for r in orders.customer_unique_books(spark, folder).collect()}
    assert got["C1"].after_flatten == [None, "B1", "B2"]
    assert got["C2"].before_flatten == [[]] and got["C2"].after_flatten == []
    assert got["C3"].before_flatten == [] and got["C3"].after_flatten == []


def test_approx_daily_buyers_within_bounds(spark, odd):
    rows = pq.read_table(f"{odd}/book_orders.parquet", columns=["order_timestamp", "customer_id"]).to_pylist()
    exact = defaultdict(set)
    days = set()
    for r in rows:
        if r["order_timestamp"] is None:
            continue
        day = r["order_timestamp"] // 86400
        days.add(day)
        if r["customer_id"] is not None:
            exact[day].add(r["customer_id"])
    got = {(r.order_date.toordinal() - 719163): r.buyers_estimate for r in orders.approx_daily_buyers(spark, odd).collect()}
    assert set(got) == days
    for day in days:
        n = len(exact[day])
        assert abs(got[day] - n) <= 0.15 * n


def test_approx_quantiles_rank_error(spark, odd):
    rows = pq.read_table(f"{odd}/book_orders.parquet", columns=["order_timestamp", "quantity"]).to_pylist()
    months = defaultdict(list)
    import datetime as dt
    for r in rows:
        if r["order_timestamp"] is None or r["quantity"] is None:
            continue
        d = dt.datetime.fromtimestamp(r["order_timestamp"], dt.timezone.utc).date().replace(day=1)
        months[d].append(r["quantity"])
    got = {r.month_start: r for r in orders.approx_order_quantity_quantiles(spark, odd).collect()}
    assert set(got) == set(months)
    for m, values in months.items():
        values.sort()
        n = len(values)
        for p, est in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
