"""Column profiles against plain Python, on whole tables and on small made-up ones of other types."""

from lakeshelf.operators.profile import column_profile
from lakeshelf.plans import orders
from lakeshelf.session import read_input


def profile_of(values):
    filled = [len(v) if isinstance(v, list) else v for v in values if v is not None]
    ends = (str(min(filled)), str(max(filled))) if filled else (None, None)
    return len(values), len(values) - len(filled), *ends, len(set(filled))


def test_orders_and_their_lines(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = read_input(spark, folder, "book_orders").collect()
        want = {name: profile_of([r[name] for r in rows]) for name in rows[0].__fields__}
        lines = [b for r in rows for b in r.books or []]
        want |= {f"books.{name}": profile_of([b and b[name] for b in lines]) for name in ("book_id", "quantity", "subtotal")}
        got = {r.column_name: r for r in orders.column_profile(spark, folder).collect()}
        assert got.keys() == want.keys()
        for name, (*exact, distinct) in want.items():
            r = got[name]
            assert [r.entries, r.nulls, r.min_value, r.max_value] == exact, name
            assert abs(r.distinct_estimate - distinct) <= 0.15 * distinct, name


def test_other_types_odd_names_and_empty_tables(spark):
    df = spark.sql("SELECT * FROM VALUES (map('a', 1), named_struct('x', 2), X'0F', 10, NULL), (NULL, NULL, NULL, 9, NULL) AS t(m, s, b, `a.b`, `c``d`)")
    rows = {r[0]: tuple(r[1:]) for r in column_profile(df).collect()}
    assert rows == {"m": (2, 1, 1, "1", "1"), "s": (2, 1, 1, '{"x":2}', '{"x":2}'), "b": (2, 1, 1, "0F", "0F"), "a.b": (2, 0, 2, "9", "10"), "c`d": (2, 2, 0, None, None)}
    assert {tuple(r[1:]) for r in column_profile(spark.createDataFrame([], "a int, b array<struct<c: int>>")).collect()} == {(0, 0, 0, None, None)}
