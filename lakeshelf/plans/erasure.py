"""Erasing one customer's rows from versioned tables, earlier versions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.customers import customers
from lakeshelf.plans.orders import orders
from lakeshelf.plans.snapshots import VersionedTable
from lakeshelf.session import new_work_dir


class RowsRemain(RuntimeError):
    """Rows of removed versions that are still on storage."""


def erase_customer(table: VersionedTable, customer_id: str) -> None:
    """Remove the customer's rows as a new version, and all versions before it with their data.

    Ids are compared without case and spaces at either end.  Only the parts of
    the table that hold the customer are written anew.  Data that earlier runs
    wrote is not deleted here; :class:`RowsRemain` then names the folders that the
    storage's owner has to delete.
    """
    table.delete(F.lower(F.trim("customer_id")) == customer_id.strip(" ").lower())
    table.vacuum(retain_hours=0, force=True)
    folders = table.expired_folders()
    if folders:
        raise RowsRemain(f"delete these folders to finish erasing: {', '.join(folders)}")


def customer_erase(spark: SparkSession, data_dir: str, customer_id: str = "C00000017") -> DataFrame:
    """The orders after erasing one customer from the orders and customers tables."""
    work = new_work_dir(spark, "erase")
    tables = [VersionedTable.create_as(spark, f"{work}/{name}", read(spark, data_dir)) for name, read in (("orders", orders), ("customers", customers))]
    for table in tables:
        erase_customer(table, customer_id)
    return tables[0].read()


# Expected result as SQL (DuckDB dialect, input tables as views by name).

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT * FROM book_orders WHERE coalesce(lower(trim(customer_id, ' ')) <> 'c00000017', true)
"""
