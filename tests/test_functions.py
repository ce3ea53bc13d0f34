"""Column functions on hand-made edge cases."""

from decimal import Decimal

from pyspark.sql import functions as F

from lakeshelf import functions as fx


def test_json_field_is_case_sensitive_and_null_safe(spark):
    # Made-up profiles: valid, wrong key case, JSON null, cut off, not JSON, escaped and padded names.
    rows = [('{"first_name": "Ann", "address": {"country": "China"}}',),
            ('{"First_Name": "Bob", "last_name": null}',),
            ('{"first_name": "Cy", "address": ',),
            ("not json",), (None,),
            ('{"first_name": "  \\u00c5sa ", "address": {"city": "X"}}',)]
    df = spark.createDataFrame(rows, "profile string")
    got = df.select(fx.json_field("profile", "first_name").alias("f"), fx.json_field("profile", "last_name").alias("l"),
                    fx.json_field("profile", "address", "country").alias("c")).collect()
    assert [tuple(r) for r in got] == [("Ann", None, "China"), (None, None, None), (None, None, None),
                                       (None, None, None), (None, None, None), ("  Åsa ", None, None)]


def test_parse_json_text_uses_sample_schema(spark):
    df = spark.createDataFrame([('{"first_name":"a","address":{"city":"q"},"extra":1}',), ("{bad",), (None,)], "p string")
    out = df.select(fx.parse_json_text("p", '{"first_name":"x","address":{"city":"c","country":"k"}}').alias("s"))
    assert [f.name for f in out.schema["s"].dataType.fields] == ["address", "first_name"]
    rows = out.collect()
    assert rows[0].s.first_name == "a" and rows[0].s.address.city == "q" and rows[0].s.address.country is None
    assert rows[1].s is None or all(v is None for v in rows[1].s)
    assert rows[2].s is None


def test_email_url_and_site_type(spark):
    # Made-up addresses: ordinary, two '@', none, upper-case suffix, trailing space, NULL.
    emails = ["a@x.com", "b@y@z.org", "noat.edu", "c@W.COM", "d@v.com ", "e@u.io", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = df.select(fx.get_url("email").alias("u"), fx.site_type("email").alias("t")).collect()
    assert [tuple(r) for r in got] == [
        ("https://www.x.com", "commercial business"),
        ("https://www.y", "ngo"),
        (None, "educational institution"),
        ("https://www.W.COM", "unknown extention for domain:W.COM"),
        ("https://www.v.com ", "unknown extention for domain:v.com "),
        ("https://www.u.io", "unknown extention for domain:u.io"),
        (None, None),
    ]


def test_sql_functions_match_column_functions(spark):
    fx.register_email_functions(spark)
    got = spark.sql("SELECT get_url('a@b.edu') AS u, site_type('a@b.edu') AS t").first()
    assert (got.u, got.t) == ("https://www.b.edu", "educational institution")


def test_discount_truncates_toward_zero(spark):
    df = spark.createDataFrame([([7, -7, 1, None, 10],)], "v array<bigint>")
    assert df.select(fx.discounted("v").alias("d")).first().d == [5, -5, 0, None, 8]
    assert Decimal("0.8") * 7 == Decimal("5.6")


def test_days_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1641027308,), (86399,), (-1,), (None,)], "t bigint")
        got = df.select(fx.utc_day("t").alias("d"), F.unix_seconds(fx.utc_midnight_of_epoch("t")).alias("m"),
                        F.unix_seconds(fx.utc_midnight(fx.epoch_to_timestamp("t"))).alias("m2")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [str(r.d) for r in got] == ["2022-01-01", "1970-01-01", "1969-12-31", "None"]
    assert [r.m for r in got] == [1640995200, 0, -86400, None]
    assert [r.m2 for r in got] == [1640995200, 0, -86400, None]


def test_array_helpers_never_raise(spark):
    df = spark.createDataFrame([([{"book_id": "B1", "quantity": None, "subtotal": 3}, None],), ([],), (None,)],
                               "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>")
    got = df.select(fx.first_line("books")["book_id"].alias("f"), fx.field_of_lines("books", "book_id").alias("ids"),
                    fx.line_sum("books", "subtotal").alias("s"), fx.line_sum("books", "quantity").alias("q")).collect()
    assert [tuple(r) for r in got] == [("B1", ["B1", None], 3, 0), (None, [], 0, 0), (None, None, 0, 0)]


def test_profile_struct_agrees_with_key_paths_on_odd_customers(spark, odd):
    from lakeshelf.plans import customers

    parsed = customers.customer_profile_parse(spark, odd)
    fields = customers.customer_profile_fields(spark, odd)
    rows = (customers.customers(spark, odd).select("customer_id", "profile")
            .where(F.get_json_object("profile", "$").isNotNull())
            .join(parsed, "customer_id").join(fields, "customer_id").collect())
    assert rows
    for r in rows:
        s = r.profile_struct
        assert (s.first_name, s.last_name) == (r.first_name, r.last_name)
        assert (s.address.city if s.address else None, s.address.country if s.address else None) == (r.city, r.country)


def test_only_complete_json_counts(spark):
    """Deliberately broken lines, made up for the test."""
    from lakeshelf.schemas import ORDERS
    from lakeshelf.sources.json_lines import classify_lines

    broken = ['{"order_id":"1"}{"order_id":"2"}', '{"order_id":"1"} junk}', '{"order_id":"1"}}', "{'order_id':'1'}"]
    lines = spark.createDataFrame([(t,) for t in [*broken, ' {"order_id":"1"} ']], "line string")
    assert [r._good for r in classify_lines(lines, ORDERS).collect()] == [False] * 4 + [True]
    names = spark.createDataFrame([('{"a":"A"} junk',), ('{"a":"A"}',)], "p string").select(fx.json_field("p", "a").alias("a"))
    assert [r.a for r in names.collect()] == [None, "A"]


def test_text_that_closes_the_value_itself_is_not_complete_json(spark):
    """Made-up broken lines that would end an enclosing array."""
    texts = ['{"a":"1"},"end"] junk', '{"a":"1"}, 5] x', '{"a":"1"}]', '{"a":"1"} ', '["a"', None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fx.json_field("text", "a").alias("a"), fx.complete_json("text").alias("whole"))
    assert [tuple(r) for r in rows.collect()] == [(None, None)] * 3 + [("1", '{"a":"1"} ')] + [(None, None)] * 2
