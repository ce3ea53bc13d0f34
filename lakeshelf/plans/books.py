"""Jobs over the books tables: views, CSV export, external tables, merges and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.mutations import apply_changes, rows_to_insert
from lakeshelf.plans.snapshots import VersionedTable
from lakeshelf.schemas import BOOKS
from lakeshelf.session import FileSystem, create_work_database, new_work_dir, read_input, unique_name
from lakeshelf.sources import csv_files, tables

COMPUTER_SCIENCE = "Computer Science"
BOOK_COLUMNS = ["book_id", "title", "author", "category", "price"]


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "book_catalog")


def load_books_table(spark: SparkSession, data_dir: str, database: str) -> str:
    """Load the book catalog into a managed table ``<database>.books``."""
    name = f"{database}.books"
    tables.create_table_as(catalog(spark, data_dir), name)
    return name


def computer_science_view(spark: SparkSession, books_table: str, view: str) -> str:
    """Store a catalog view of the Computer Science books of ``books_table``."""
    tables.stored_view(spark, view, f"SELECT * FROM {books_table} WHERE category = '{COMPUTER_SCIENCE}'")
    return view


def books_view_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored catalog view of Computer Science books, read from a new session."""
    work = new_work_dir(spark, "books-view")
    db = create_work_database(spark, work)
    view = computer_science_view(spark, load_books_table(spark, data_dir, db), f"{db}.cs_books")
    return spark.newSession().table(view)


def distinct_categories_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct categories, named as a view of this session only."""
    name = unique_name("book_categories")
    tables.session_view(catalog(spark, data_dir).select("category").distinct(), name)
    return spark.table(name)


def global_temp_view(spark: SparkSession, data_dir: str, min_price: float = 30.0) -> DataFrame:
    """Books priced over ``min_price``, highest first, shared with a second session."""
    name = unique_name("priced_books")
    query = catalog(spark, data_dir).where(F.col("price") > min_price).orderBy(F.col("price").desc())
    qualified = tables.application_view(query, name)
    return spark.newSession().table(qualified)


def books_csv_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the books table as ';'-separated CSV with a header, then read the folder back."""
    folder = folder or new_work_dir(spark, "books-csv")
    csv_files.append_csv(catalog(spark, data_dir), folder)
    return csv_files.read_csv_folder(spark, folder, BOOKS)


def books_external_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the books at a chosen location as an external table, drop it, and register it again.

    Dropping an external table removes only the name; the files stay and the
    re-registered table reads the same rows.
    """
    work = new_work_dir(spark, "books-external")
    location = location or f"{work}/books"
    db = create_work_database(spark, work)
    name = f"{db}.books_external"
    tables.create_table_as(catalog(spark, data_dir), name, path=location)
    spark.sql(f"DROP TABLE {name}")
    if not FileSystem(spark, location).data_files(location):
        raise RuntimeError(f"dropping external table {name} removed files at {location}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def merge_new_books(target: VersionedTable, source: DataFrame) -> int:
    """Insert Computer Science source books whose (book_id, title) the table lacks.

    Only the new rows are written, as the table's next version.
    """
    new = rows_to_insert(target.read(), source, ["book_id", "title"], F.col("category") == F.lit(COMPUTER_SCIENCE))
    return target.append(new, "MERGE")


def books_cdc(catalog_df: DataFrame, changes: DataFrame) -> DataFrame:
    """The books after applying the change feed (latest change per book wins)."""
    return apply_changes(catalog_df, changes, "book_id", "row_status", "row_time",
                         value_cols=["title", "author", "category", "price"],
                         tie_breakers=["price", "title", "author", "category"])


def books_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the books change feed to the books table, written as a new version."""
    table = VersionedTable.create(spark, new_work_dir(spark, "books-cdc"), BOOKS)
    table.overwrite(catalog(spark, data_dir), "WRITE")
    changes = read_input(spark, data_dir, "book_changes")
    table.overwrite(books_cdc(table.read(), changes), "MERGE")
    return table.read()


# Expected results as SQL (DuckDB dialect, input tables as views by name).

BOOKS_SQL = "SELECT * FROM book_catalog"

COMPUTER_SCIENCE_BOOKS_SQL = "SELECT * FROM book_catalog WHERE category = 'Computer Science'"

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM book_catalog"

PRICED_BOOKS_SQL = "SELECT * FROM book_catalog WHERE price > 30 ORDER BY price DESC"

BOOKS_AFTER_CDC_SQL = """
WITH feed AS (
  SELECT *, upper(row_status) = 'DELETE' AS is_delete FROM book_changes WHERE book_id IS NOT NULL),
winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_time DESC, is_delete DESC,
             price DESC NULLS LAST, title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM feed) WHERE rn = 1)
SELECT coalesce(w.book_id, c.book_id) AS book_id,
       CASE WHEN w.book_id IS NULL THEN c.title ELSE w.title END AS title,
       CASE WHEN w.book_id IS NULL THEN c.author ELSE w.author END AS author,
       CASE WHEN w.book_id IS NULL THEN c.category ELSE w.category END AS category,
       CASE WHEN w.book_id IS NULL THEN c.price ELSE w.price END AS price
FROM book_catalog c FULL OUTER JOIN winner w ON c.book_id = w.book_id
WHERE NOT coalesce(w.is_delete, false)
"""

BOOKS_AFTER_MERGE_SQL = """
SELECT * FROM book_catalog
UNION ALL
SELECT u.* FROM book_updates u
WHERE u.category = 'Computer Science'
  AND NOT EXISTS (SELECT 1 FROM book_catalog c WHERE c.book_id = u.book_id AND c.title = u.title)
"""
