"""JSON orders keep values that fit no column, against a reader of the text written here. The lines are made up."""

import json
import re

from lakeshelf.plans.json_orders import rescue_lines, split_lines
from lakeshelf.schemas import ORDER_LINE, ORDERS
from lakeshelf.session import read_input

LINES = [
    r'{"order_id":"1", "quantity":"3", "total": 2.50, "coupon": 1e5, "note":"a \"b\" \u00e9 \\", "gone":null}',
    r'{ "Order_id" : 7, "x" : { "k" : [ 1.50 , "1 , 2", "\u00e9\/\\\"", -0, true, null, "", "5" ] }, "é" : [ ], "a b": false }',
    r'{"order_id":5,"books":[{"book_id":"B1","quantity":1,"subtotal":2.0}],"order_timestamp":"2024-01-01T00:00:00"}',
    r'{"order_id":"6","books":[{"book_id":"B1","quantity":1,"subtotal":2,"gift":true}, null],"quantity":2}',
    r'{"books":{"book_id":"B1"},"total":99999999999999999999,"\u0063":"\u0002","d":"\u00011","n":["\u00011"]}',
    r'{"again":1,"again":"two"}', "{}", " { } ", "[]", '"{}"', "", '{"order_id":"1"', '{"order_id":"1"} x', "7", None,
]


class Number(str):
    """A JSON number as it is written."""


def without_space(text):
    return re.sub(r'("(?:[^"\\]|\\.)*")|\s+', lambda m: m[1] or "", text)


def member_texts(line):
    """Each top-level key's value as it stands in the line."""
    decoder, found, rest = json.JSONDecoder(), {}, line.strip()[1:].lstrip()
    while rest[0] != "}":
        key, end = decoder.raw_decode(rest)
        rest = rest[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(rest)
        found[key] = value if isinstance(value, str) else None if value is None else without_space(rest[:end])
        rest = rest[end:].lstrip().removeprefix(",").lstrip()
    return found


def fits_whole(value):
    return value is None or isinstance(value, Number) and re.fullmatch(r"-?\d+", value) is not None and -2**63 <= int(value) < 2**63


def expected(line):
    """The declared values and the rescued ones; None if the line is no JSON object."""
    try:
        record = json.loads(line or "", parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    texts, kept, rescued = member_texts(line), {}, {k for k in record if k not in ORDERS.fieldNames()}
    for name in ORDERS.fieldNames():
        value = record.get(name)
        if name == "books":
            rows = value if isinstance(value, list) else []
            fits = value is None or isinstance(value, list) and all(
                b is None or isinstance(b, dict) and fits_whole(b.get("quantity")) and fits_whole(b.get("subtotal")) for b in rows)
            whole = lambda v: None if v is None else int(v)
            kept[name] = [b and (b.get("book_id"), whole(b.get("quantity")), whole(b.get("subtotal"))) for b in rows] if fits and value is not None else None
            if not fits or any(set(b or ()) - set(ORDER_LINE.fieldNames()) for b in rows):
                rescued.add(name)
        elif name in ("order_id", "customer_id"):
            kept[name] = texts.get(name)
        else:
            kept[name] = int(value) if value is not None and fits_whole(value) else None
            if not fits_whole(value):
                rescued.add(name)
    return tuple(kept.values()), sorted((k, texts[k]) for k in rescued if texts[k] is not None)


def check(lines):
    good, bad = rescue_lines(lines)
    got = {(r.file_name, r.line_no): (tuple([b and tuple(b) for b in v] if isinstance(v, list) else v for v in r[2:-1]), [tuple(x) for x in r.rescued]) for r in good.collect()}
    want = {(r.file_name, r.line_no): expected(r.line) for r in lines.collect()}
    for key, value in want.items():
        assert got.get(key) == value, key
    assert {(r.file_name, r.line_no) for r in bad.collect()} == {k for k, v in want.items() if v is None}
    return got


def test_odd_values_are_kept_as_written(spark):
    got = check(spark.createDataFrame([("f", n, line) for n, line in enumerate(LINES)], "file_name string, line_no long, line string"))
    assert got["f", 0][1] == [("coupon", "1e5"), ("note", 'a "b" é \\'), ("quantity", "3"), ("total", "2.50")]


def test_whole_tables_equal_the_reader_here_and_the_strict_load(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_input(spark, folder, "order_json_lines")
        check(lines)
        strict, _ = split_lines(lines)
        assert strict.exceptAll(rescue_lines(lines)[0].drop("rescued")).isEmpty()


def test_a_very_long_line_is_read(spark):
    books = [{"book_id": f"B{n} \"", "quantity": n, "subtotal": 1.5} for n in range(20_000)]
    check(spark.createDataFrame([("f", 1, json.dumps({"books": books}))], "file_name string, line_no long, line string"))
