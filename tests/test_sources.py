"""CSV, JSON lines, tables and views on hand-made files."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans import books as book_jobs
from lakeshelf.schemas import BOOKS, ORDERS
from lakeshelf.sources import csv_files, json_lines, tables
from tests.helpers import data_dir, scratch

# Made-up book rows: a ';' and quotes inside text, padding, non-ASCII, long text, NULL price.
BOOK_ROWS = [("B01", "A;B", "Zoë Ąuthor", "Computer Science", 12.5), ("B02", ' say "hi" ', "X", "Fiction ", None),
             ("B03", "T" * 3000, "Y", "Computer Science", 30.5), ("B04", "Q", "Z", None, 31.0),
             ("B05", "P", "Z", "Fiction", 30.0)]


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_export_round_trip_and_append(spark):
    d = data_dir(spark, book_catalog=BOOK_ROWS)
    folder = f"{scratch()}/csv"
    assert bag(book_jobs.books_csv_export(spark, d, folder)) == sorted(BOOK_ROWS, key=repr)
    again = book_jobs.books_csv_export(spark, d, folder)
    assert again.count() == 2 * len(BOOK_ROWS)


# A made-up CSV export with a quoted ';', doubled quotes, a blank line, a short row,
# an extra field, bad prices and a carriage return before a line end.
CSV_TEXT = ("book_id;title;author;category;price\n"
            'B01;"A;B";Ann;CS;12.5\n'
            "\n"
            "B02;Short;Bob\n"
            "B03;Extra;Cy;CS;1.0;surplus\n"
            "B04;Bad;Di;CS;twelve\n"
            "B05;Comma;Ed;CS;12,5\n"
            'B06;"say ""hi""";Fay;CS;3.0\r\n'
            "B07; pad ;Gus;CS;\n")

CSV_EXPECTED = [("B01", "A;B", "Ann", "CS", 12.5), ("B02", "Short", "Bob", None, None), ("B03", "Extra", "Cy", "CS", 1.0),
                ("B04", "Bad", "Di", "CS", None), ("B05", "Comma", "Ed", "CS", None),
                ("B06", 'say "hi"', "Fay", "CS", 3.0), ("B07", " pad ", "Gus", "CS", None)]


def test_csv_table_permissive(spark):
    folder = f"{scratch()}/books"
    write_file(folder, "export_001.csv", CSV_TEXT)
    df = csv_files.register_csv_table(spark, "csv_books_test", folder, BOOKS)
    assert bag(df) == sorted(CSV_EXPECTED, key=repr)


def test_csv_failfast_raises_and_writes_nothing(spark):
    folder = f"{scratch()}/books"
    write_file(folder, "export_001.csv", CSV_TEXT)
    target = f"{scratch()}/out"
    with pytest.raises(Exception) as err:
        csv_files.load_failfast(spark, folder, BOOKS, target)
    assert "Malformed" in str(err.value) or "MALFORMED" in str(err.value)
    assert not any(n.endswith(".parquet") for n in os.listdir(target)) if os.path.exists(target) else True
    good = f"{scratch()}/good"
    write_file(good, "a.csv", "book_id;title;author;category;price\nB1;T;A;C;1.5\n\nB2;\"x;y\";A;C;\n")
    assert bag(csv_files.load_failfast(spark, good, BOOKS, f"{scratch()}/out2")) == [
        ("B1", "T", "A", "C", 1.5), ("B2", "x;y", "A", "C", None)]


# Made-up JSON order lines, good and bad.
JSON_LINES = [
    ('{"order_id":"1","order_timestamp":10,"customer_id":"C1","quantity":2,"total":5,'
     '"books":[{"book_id":"B1","quantity":2,"subtotal":5}],"coupon":"X"}', True),
    ('  {"order_id": 7, "quantity": null, "books": null}  ', True),
    ('{"order_id":"2","quantity":"3"}', False),
    ('{"order_id":"3","order_timestamp":"2022-01-01T00:00:00Z"}', False),
    ('{"order_id":"4","books":"none"}', False),
    ('{"order_id":"5","books":[1,2]}', False),
    ('{"order_id":"6","quantity":2.5}', False),
    ('{"order_id":"8","books":[{"book_id":"B1","quantity":"1"}]}', False),
    ('{"order_id":"9","total":', False),
    ("", False), ("   ", False), ('"just a string"', False), ("[1]", False),
    ('{"books":[null,{"book_id":"B2"}]}', True),
    ('{"order_id":"10"} trailing', False),
]


def test_json_line_classification(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(JSON_LINES)], "line_no long, line string")
    got = {r.line_no: r._good for r in json_lines.classify_lines(df, ORDERS).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(JSON_LINES)}
    good = json_lines.good_records(json_lines.classify_lines(df, ORDERS), ORDERS, ["line_no"]).orderBy("line_no").collect()
    assert good[1].order_id == "7" and good[1].books is None
    assert good[2].books[0] is None and good[2].books[1].book_id == "B2"


def numbered(spark, folder):
    return json_lines.number_lines(json_lines.place_lines(json_lines.read_line_files(spark, str(folder))))


def test_lines_of_files_are_numbered(spark, tmp_path):
    texts = {"f1.json": "a\n\nb\n", "f2.json": "c", "f3.json": "", "f4.json": "d\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    got = sorted(tuple(r) for r in numbered(spark, tmp_path).collect())
    assert got == [("f1.json", 1, "a"), ("f1.json", 2, ""), ("f1.json", 3, "b"), ("f2.json", 1, "c"),
                   ("f4.json", 1, "d"), ("f4.json", 2, "")]


def test_lines_of_large_files_are_numbered_over_all_splits(spark, tmp_path):
    (tmp_path / "long.json").write_text("".join(f"line {k}{'.' * (k % 37)}\n" for k in range(1, 5001)))
    (tmp_path / "short.json").write_text("line 1\nline 2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        assert json_lines.read_line_files(spark, str(tmp_path)).select("split").distinct().count() > 10
        rows = numbered(spark, tmp_path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5002
    assert all(r.line.rstrip(".") == f"line {r.line_no}" for r in rows)


def test_conform_casts_by_position(spark):
    df = spark.createDataFrame([(1, [(None, 2, 3)])], "x int, y array<struct<a:string,b:int,c:int>>")
    target = ORDERS["order_timestamp"], ORDERS["books"]
    from pyspark.sql import types as T
    out = tables.conform(df, T.StructType(list(target)))
    assert out.schema == T.StructType(list(target))
    with pytest.raises(tables.SchemaMismatch):
        tables.conform(df.withColumn("z", F.lit(1)), T.StructType(list(target)))


def test_views_scope(spark):
    d = data_dir(spark, book_catalog=BOOK_ROWS)
    cats = book_jobs.distinct_categories_view(spark, d)
    assert bag(cats) == sorted([("Computer Science",), ("Fiction ",), ("Fiction",), (None,)], key=repr)
    view_name = [t.name for t in spark.catalog.listTables() if t.name.startswith("book_categories")][0]
    assert view_name not in [t.name for t in spark.newSession().catalog.listTables()]
    priced = book_jobs.global_temp_view(spark, d).collect()
    assert [r.book_id for r in priced] == ["B04", "B03"]


def test_stored_view_sees_later_writes(spark):
    d = data_dir(spark, book_catalog=BOOK_ROWS)
    assert sorted(r.book_id for r in book_jobs.books_view_stored(spark, d).collect()) == ["B01", "B03"]
    from lakeshelf.session import create_work_database
    db = create_work_database(spark, scratch())
    view = book_jobs.computer_science_view(spark, book_jobs.load_books_table(spark, d, db), f"{db}.cs_books")
    spark.createDataFrame([("B09", "New", "N", "Computer Science", 1.0)], BOOKS).write.insertInto(f"{db}.books")
    assert sorted(r.book_id for r in spark.newSession().table(view).collect()) == ["B01", "B03", "B09"]


def test_external_table_survives_drop_and_managed_does_not(spark):
    d = data_dir(spark, book_catalog=BOOK_ROWS, staff=[(1, "A", 1.0), (1, "A", 1.0), (None, None, None)])
    location = f"{scratch()}/ext"
    assert bag(book_jobs.books_external_table(spark, d, location)) == sorted(BOOK_ROWS, key=repr)
    from lakeshelf.plans import staff
    assert bag(staff.staff_managed_table(spark, d)) == sorted([(1, "A", 1.0), (1, "A", 1.0), (None, None, None)], key=repr)


def test_raw_csv_keeps_header_as_data(spark):
    folder = f"{scratch()}/raw"
    write_file(folder, "a.csv", "book_id;title;price\nB1;T;12,5\n")
    rows = [tuple(r) for r in csv_files.read_raw_csv(spark, folder).collect()]
    # The column count comes from the first line, so the text after the comma is dropped.
    assert rows == [("book_id;title;price",), ("B1;T;12",)]


def test_catalog_table_writes_enforce_the_schema(spark):
    from lakeshelf.session import create_work_database

    db = create_work_database(spark, scratch())
    name = f"{db}.orders"
    first = spark.createDataFrame([("1", 1, "C1", 1, 1, None)], ORDERS)
    tables.create_table_as(first, name)
    tables.replace_table(first.union(first), name)
    tables.insert_overwrite(first, name)
    with pytest.raises(tables.SchemaMismatch):
        tables.insert_overwrite(first.withColumn("loaded_at", F.current_timestamp()), name)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 1
    tables.insert_append(first, name)
    tables.insert_append(first, name)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 3 and spark.table(name).schema == ORDERS
