"""Batch jobs over the nested order table.

Each ``*(spark, data_dir)`` function reads the input tables from
``data_dir`` and returns the job's result as a DataFrame; the transforms
they are built from take DataFrames, so the same code runs on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf import functions as fx
from lakeshelf.operators import aggregates as agg
from lakeshelf.operators import quality
from lakeshelf.operators.columns import sanitize_columns
from lakeshelf.operators import profile
from lakeshelf.operators.lookup import lookup_join
from lakeshelf.plans.customers import profile_names
from lakeshelf.plans.snapshots import VersionedTable
from lakeshelf.schemas import PIVOT_BOOK_IDS
from lakeshelf.sources.tables import SchemaMismatch
from lakeshelf.session import new_work_dir, read_input, table_path


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "book_orders")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "book_catalog")


# --------------------------------------------------------------- transforms
def explode_lines(df: DataFrame, *keep: str) -> DataFrame:
    """One row per order line (NULL or empty arrays give none; a NULL line gives a NULL ``book``)."""
    return df.select(*keep, F.explode("books").alias("book"))


def order_lines(df: DataFrame, *keep: str) -> DataFrame:
    """Order lines with their fields as columns."""
    return explode_lines(df, *keep).select(
        *keep, F.col("book.book_id").alias("book_id"), F.col("book.quantity").alias("quantity"),
        F.col("book.subtotal").alias("subtotal"))


def baskets(df: DataFrame) -> DataFrame:
    """Per order row, its basket: the array of line book ids in line order."""
    return df.select("customer_id", "order_id", fx.field_of_lines("books", "book_id").alias("basket"))


# --------------------------------------------------------------------- jobs
def order_lines_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested orders as one row per order line, the line struct unchanged."""
    return explode_lines(orders(spark, data_dir), "order_id", "customer_id")


def order_lines_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the book's title, category and list price (NULL when not in the catalog).

    The catalog is a fixed-size reference table, so Catalyst broadcasts it
    from its file size and the lines never shuffle.
    """
    lines = order_lines(orders(spark, data_dir), "order_id", "customer_id", "order_timestamp")
    books = catalog(spark, data_dir).select("book_id", "title", "category", "price")
    return (lookup_join(lines, books, "book_id", "left")
            .select("order_id", "customer_id", fx.epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
                    "book_id", "quantity", "subtotal", "title", "category", "price"))


def customer_book_pivot_rows(df: DataFrame) -> DataFrame:
    lines = order_lines(df, "customer_id")
    return agg.pivot_sum(lines, "customer_id", "book_id", PIVOT_BOOK_IDS, "quantity")


def customer_book_pivot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The transactions table: copies bought per customer for each listed book id.

    The table at ``path`` (default: a new folder under the shared root) is
    replaced whole on each run and read back.
    """
    path = path or new_work_dir(spark, "transactions")
    customer_book_pivot_rows(orders(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_order_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the distinct order ids and the distinct baskets (arrays sorted)."""
    b = baskets(orders(spark, data_dir))
    return b.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("order_id")).alias("orders_set"),
        F.sort_array(F.collect_set("basket")).alias("books_set"))


def customer_unique_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the distinct baskets and the distinct book ids over all of them."""
    b = baskets(orders(spark, data_dir))
    sets = b.groupBy("customer_id").agg(F.sort_array(F.collect_set("basket")).alias("before_flatten"))
    return sets.select("customer_id", "before_flatten", agg.flatten_distinct("before_flatten").alias("after_flatten"))


def customer_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and distinct book of their orders, with its order lines and copies.

    The same facts as the distinct books of :func:`customer_unique_books`, in
    rows that stay small however much one customer orders.
    """
    lines = order_lines(orders(spark, data_dir), "customer_id", "order_id")
    return lines.groupBy("customer_id", "book_id").agg(F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("copies"))


def multi_copy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with at least one line of two or more copies, with those lines."""
    o = orders(spark, data_dir)
    return (o.select("order_id", "books",
                     fx.lines_where("books", lambda x: x["quantity"] >= 2).alias("mutilplecopies"))
            .where(F.size("mutilplecopies") > 0))


def discounted_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, line subtotals and the subtotals after a 20% discount (truncated).

    The discount maps the pruned ``books.subtotal`` array rather than the
    whole line structs, so only that nested field is needed from each line.
    """
    o = orders(spark, data_dir)
    subtotal = fx.field_of_lines("books", "subtotal")
    return o.select("order_id", "books", subtotal.alias("subtotal"),
                    fx.discounted(subtotal).alias("subtotal_after_discount"))


def numeric_id_equals(col: str, number: int):
    """``col`` is all digits and equals ``number`` as a number (leading zeros allowed).

    A string comparison instead of a cast, so non-numeric ids are skipped
    rather than raising, and the suffix test is pushed to the Parquet scan.
    """
    if number < 0:
        return F.lit(False)
    pattern = "^0+$" if number == 0 else f"^0*{number}$"
    return F.col(col).endswith(str(number)) & F.col(col).rlike(pattern)


def order_first_book(spark: SparkSession, data_dir: str, order_number: int = 1000) -> DataFrame:
    """Look up an order by its numeric id and return its first order line."""
    o = orders(spark, data_dir).where(numeric_id_equals("order_id", order_number))
    first = fx.first_line("books")
    return o.select("order_id", first["book_id"].alias("first_book_id"), first.alias("first_book"))


def first_line_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of each order's first line as columns (NULL when there is none)."""
    return (orders(spark, data_dir).select("order_id", "customer_id", fx.first_line("books").alias("first_line"))
            .select("order_id", "customer_id", "first_line.*"))


def order_book_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the array of its lines' book ids."""
    return orders(spark, data_dir).select("order_id", "customer_id",
                                          fx.field_of_lines("books", "book_id").alias("book_ids"))


def order_key_audit(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Primary-key audit: key values held by several rows, and the NULL key."""
    return quality.duplicate_keys(orders(spark, data_dir).select(*keys), list(keys))


def orphan_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key audit: order rows naming a customer that does not exist."""
    o = orders(spark, data_dir).select("order_id", "customer_id")
    customers = read_input(spark, data_dir, "customer_feed").select("customer_id")
    return quality.orphans(o, customers, "customer_id").select("order_id", "customer_id")


def orphan_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key audit: order lines whose book id is not in the catalog."""
    lines = (orders(spark, data_dir)
             .select("order_id", F.posexplode("books").alias("line_index", "book"))
             .select("order_id", F.col("line_index").cast("int").alias("line_index"),
                     F.col("book.book_id").alias("book_id")))
    return quality.orphans(lines, catalog(spark, data_dir).select("book_id"), "book_id").select(
        "order_id", "line_index", "book_id")


def order_header_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header quantity or total is NULL or disagrees with the line sums."""
    o = orders(spark, data_dir)
    checked = quality.header_mismatch(o, {"quantity": ("books", "quantity", "line_quantity"),
                                          "total": ("books", "subtotal", "line_total")})
    return checked.select("order_id", "quantity", "line_quantity", "total", "line_total")


def order_counts(df: DataFrame) -> DataFrame:
    """Per customer (NULL is one group), the number of rows with an order id."""
    return agg.count_non_null_by(df, "customer_id", "order_id", "count_of_orders")


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-count report, whose headings have spaces, with writable column names."""
    report = order_counts(orders(spark, data_dir)).toDF("customer id", "count of orders")
    return sanitize_columns(report)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each column and line field of the orders is, how many values it has and their range."""
    return profile.column_profile(orders(spark, data_dir))


def orders_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the orders table (answered from Parquet footers where possible)."""
    return orders(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def sorted_by_quantity(df: DataFrame) -> DataFrame:
    """All rows in ascending quantity, NULL first.  On an unaggregated stream
    Spark refuses this sort when the query starts.

    A hash of the row orders rows of equal quantity, so that the most common
    quantity is sorted by many tasks.
    """
    return df.orderBy(F.col("quantity").asc_nulls_first(), F.xxhash64(*df.columns))


def orders_sorted_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_by_quantity(orders(spark, data_dir))


def category_daily_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies sold and revenue per book category and UTC day.

    Lines join the broadcast catalog and aggregate partially in the same
    stage, so only one partial row per (category, day) and task is shuffled.
    """
    lines = order_lines(orders(spark, data_dir), "order_timestamp")
    books = catalog(spark, data_dir).select("book_id", "category")
    joined = lookup_join(lines, books, "book_id", "inner")
    return (joined.groupBy("category", fx.utc_day("order_timestamp").alias("order_date"))
            .agg(F.sum("quantity").alias("copies"), F.sum("subtotal").alias("revenue")))


def top_books_by_copies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Books ranked by copies ordered; every book with rank <= k (ties kept), with its title."""
    lines = order_lines(orders(spark, data_dir)).where(F.col("book_id").isNotNull())
    copies = lines.groupBy("book_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("copies"))
    top = agg.top_ranked(copies, F.col("copies").desc(), k)
    titles = catalog(spark, data_dir).select("book_id", "title")
    return lookup_join(top, titles, "book_id", "left").select("book_id", "title", "copies", "rank")


def country_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, books and money per customer country and UTC month.

    Every order row counts; orders whose customer is unknown (or whose
    profile has no readable country) fall under a NULL country.  The measures
    are additive, so orders are first summed per (customer, month) and only
    those partial rows are joined to the customers: the join input shrinks
    from orders to customer-months, and a customer holding a large share of
    the orders becomes a handful of rows before any shuffle by customer.
    """
    per_customer = (orders(spark, data_dir)
                    .groupBy("customer_id", fx.month_start(fx.utc_day("order_timestamp")).alias("month_start"))
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("books"),
                         F.sum("total").alias("spend")))
    countries = profile_names(read_input(spark, data_dir, "customer_feed"), with_country=True).select(
        "customer_id", "country")
    return (lookup_join(per_customer, countries, "customer_id", "left")
            .groupBy("country", "month_start")
            .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("books").alias("books"),
                 F.sum("spend").alias("spend")))


def customer_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and money spent per customer and UTC day, every raw row counted."""
    o = orders(spark, data_dir)
    return (o.groupBy("customer_id", fx.utc_day("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spend")))


def approx_daily_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buying customers per UTC day (HyperLogLog++)."""
    o = orders(spark, data_dir).where(F.col("order_timestamp").isNotNull())
    return agg.approx_distinct_by(o.select(fx.utc_day("order_timestamp").alias("order_date"), "customer_id"),
                                  "order_date", "customer_id", "buyers_estimate", rsd)


def approx_order_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of books per order for each UTC month."""
    o = (orders(spark, data_dir).where(F.col("order_timestamp").isNotNull() & F.col("quantity").isNotNull())
         .select(fx.month_start(fx.utc_day("order_timestamp")).alias("month_start"), "quantity"))
    return agg.approx_quantiles_by(o, "month_start", "quantity", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def orders_table_rewrite(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build a versioned orders table from the Parquet order files by every kind of write.

    Create-as-select, replace (rows and schema), overwrite keeping the
    schema, a refused overwrite with an extra column (table unchanged), and
    an append: the result holds every order row exactly twice, and the
    table history lists each accepted write as a version.
    """
    files = spark.sql(f"SELECT * FROM parquet.`{table_path(data_dir, 'book_orders')}`")
    table = VersionedTable.create_as(spark, path or new_work_dir(spark, "orders-rewrite"), files)
    table.overwrite(files, "CREATE OR REPLACE TABLE AS SELECT", new_schema=True)
    table.overwrite(files, "INSERT OVERWRITE")
    before = table.latest_version()
    try:
        table.overwrite(files.withColumn("loaded_at", F.current_timestamp()), "INSERT OVERWRITE")
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("a write with an extra column was accepted")
    if table.latest_version() != before:
        raise AssertionError("a refused write changed the table")
    table.append(files, "INSERT INTO")
    return table.read()


# --------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect, input tables as views by name) stating what
# each job returns; the tests compare the Spark jobs with them.

_LINES = "(SELECT order_id, customer_id, order_timestamp, unnest(books) AS b FROM book_orders)"
_DAY = "CAST(make_timestamp(order_timestamp * 1000000) AS DATE)"

ORDER_LINES_EXPLODE_SQL = "SELECT order_id, customer_id, unnest(books) AS book FROM book_orders"

ORDER_LINES_WITH_BOOKS_SQL = f"""
SELECT l.order_id, l.customer_id, make_timestamp(l.order_timestamp * 1000000) AS order_timestamp,
       l.b.book_id AS book_id, l.b.quantity AS quantity, l.b.subtotal AS subtotal,
       c.title, c.category, c.price
FROM {_LINES} l LEFT JOIN book_catalog c ON l.b.book_id = c.book_id
"""

CUSTOMER_BOOK_PIVOT_SQL = (
    f"SELECT customer_id, "
    + ", ".join(f"CAST(sum(CASE WHEN b.book_id = '{b}' THEN b.quantity END) AS BIGINT) AS {b}"
                for b in PIVOT_BOOK_IDS)
    + f" FROM {_LINES} GROUP BY customer_id"
)

CUSTOMER_BOOKS_SQL = f"""
SELECT customer_id, b.book_id AS book_id, count(*) AS order_lines, CAST(sum(b.quantity) AS BIGINT) AS copies
FROM {_LINES} GROUP BY ALL
"""

MULTI_COPY_ORDERS_SQL = """
SELECT order_id, books, list_filter(books, lambda x: x.quantity >= 2) AS mutilplecopies
FROM book_orders WHERE len(list_filter(books, lambda x: x.quantity >= 2)) > 0
"""

DISCOUNTED_SUBTOTALS_SQL = """
SELECT order_id, books, list_transform(books, lambda x: x.subtotal) AS subtotal,
       list_transform(books, lambda x: CAST(trunc(x.subtotal * 0.8) AS INTEGER)) AS subtotal_after_discount
FROM book_orders
"""

ORDER_FIRST_BOOK_SQL = """
SELECT order_id, books[1].book_id AS first_book_id, books[1] AS first_book
FROM book_orders
WHERE regexp_full_match(order_id, '[0-9]+') AND TRY_CAST(order_id AS HUGEINT) = 1000
"""

FIRST_LINE_COLUMNS_SQL = """
SELECT order_id, customer_id, books[1].book_id AS book_id, books[1].quantity AS quantity,
       books[1].subtotal AS subtotal
FROM book_orders
"""

ORDER_BOOK_IDS_SQL = "SELECT order_id, customer_id, list_transform(books, lambda x: x.book_id) AS book_ids FROM book_orders"

ORDER_KEY_AUDIT_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count FROM book_orders
GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""

ORPHAN_ORDERS_AUDIT_SQL = """
SELECT order_id, customer_id FROM book_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
"""

ORPHAN_BOOK_LINES_SQL = """
SELECT order_id, line_index, b.book_id AS book_id
FROM (SELECT order_id, CAST(generate_subscripts(books, 1) - 1 AS INTEGER) AS line_index, unnest(books) AS b
      FROM book_orders) l
WHERE b.book_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM book_catalog c WHERE c.book_id = l.b.book_id)
"""

ORDER_HEADER_MISMATCH_SQL = """
SELECT order_id, quantity, line_quantity, total, line_total FROM (
  SELECT order_id, quantity, total,
         CAST(coalesce(list_sum(list_transform(books, lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) AS line_quantity,
         CAST(coalesce(list_sum(list_transform(books, lambda x: coalesce(x.subtotal, 0))), 0) AS BIGINT) AS line_total
  FROM book_orders)
WHERE quantity IS NULL OR total IS NULL OR quantity <> line_quantity OR total <> line_total
"""

ORDER_COUNTS_SQL = """
SELECT customer_id, CAST(count(order_id) AS BIGINT) AS count_of_orders FROM book_orders GROUP BY customer_id
"""

ORDERS_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM book_orders"

ORDERS_SORTED_BY_QUANTITY_SQL = "SELECT * FROM book_orders ORDER BY quantity ASC NULLS FIRST"

CATEGORY_DAILY_BOOKS_SQL = f"""
SELECT c.category, CAST(make_timestamp(l.order_timestamp * 1000000) AS DATE) AS order_date,
       CAST(sum(l.b.quantity) AS BIGINT) AS copies, CAST(sum(l.b.subtotal) AS BIGINT) AS revenue
FROM {_LINES} l JOIN book_catalog c ON l.b.book_id = c.book_id
GROUP BY 1, 2
"""

TOP_BOOKS_BY_COPIES_SQL = f"""
WITH copies AS (
  SELECT b.book_id AS book_id, CAST(coalesce(sum(b.quantity), 0) AS BIGINT) AS copies
  FROM {_LINES} WHERE b.book_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY copies DESC) AS INTEGER) AS rank FROM copies)
SELECT r.book_id, k.title, r.copies, r.rank
FROM ranked r LEFT JOIN book_catalog k ON r.book_id = k.book_id WHERE r.rank <= 10
"""

CUSTOMER_DAILY_SPEND_SQL = f"""
SELECT customer_id, {_DAY} AS order_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total) AS BIGINT) AS spend
FROM book_orders GROUP BY 1, 2
"""

ORDERS_TABLE_REWRITE_SQL = "SELECT * FROM book_orders UNION ALL SELECT * FROM book_orders"

COUNTRY_MONTHLY_SALES_SQL = """
SELECT CASE WHEN json_valid(c.profile) THEN json_extract_string(c.profile, '$.address.country') END AS country,
       CAST(date_trunc('month', make_timestamp(o.order_timestamp * 1000000)) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.quantity) AS BIGINT) AS books,
       CAST(sum(o.total) AS BIGINT) AS spend
FROM book_orders o LEFT JOIN customer_feed c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""
