"""Command line: run a batch job over a folder of input tables.

    python -m lakeshelf list
    python -m lakeshelf run category_daily_books /data/bookstore --out /data/reports/category_daily
    python -m lakeshelf run top_books_by_copies /data/bookstore --show 20

The session comes from the usual Spark configuration (spark-submit options or
spark-defaults.conf); jobs that write tables use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeshelf.plans import book_versions, books, buying, customers, declared, json_orders, orders, staff

JOBS = {
    "all_country_daily_books": declared.all_country_daily_books,
    "approx_daily_buyers": orders.approx_daily_buyers,
    "approx_order_quantity_quantiles": orders.approx_order_quantity_quantiles,
    "book_recommendations": buying.book_recommendations,
    "books_bought_together": buying.books_bought_together,
    "books_cdc_apply": books.books_cdc_apply,
    "books_history": book_versions.books_history,
    "category_daily_books": orders.category_daily_books,
    "column_profile": orders.column_profile,
    "country_monthly_sales": orders.country_monthly_sales,
    "customer_book_history": buying.customer_book_history,
    "customer_book_pivot": orders.customer_book_pivot,
    "customer_daily_spend": orders.customer_daily_spend,
    "customer_order_sets": orders.customer_order_sets,
    "customer_profile_fields": customers.customer_profile_fields,
    "customer_profile_parse": customers.customer_profile_parse,
    "customer_retention": buying.customer_retention,
    "customer_unique_books": orders.customer_unique_books,
    "customers_by_country": customers.customers_by_country,
    "discounted_subtotals": orders.discounted_subtotals,
    "email_domain_summary": customers.email_domain_summary,
    "first_line_columns": orders.first_line_columns,
    "json_bad_line_report": json_orders.json_bad_line_report,
    "multi_copy_orders": orders.multi_copy_orders,
    "order_arrival_lateness": json_orders.order_arrival_lateness,
    "order_book_ids": orders.order_book_ids,
    "order_header_mismatch": orders.order_header_mismatch,
    "order_key_audit": orders.order_key_audit,
    "order_lines_explode": orders.order_lines_explode,
    "order_lines_with_books": orders.order_lines_with_books,
    "orders_row_count": orders.orders_row_count,
    "orphan_book_lines": orders.orphan_book_lines,
    "orphan_orders_audit": orders.orphan_orders_audit,
    "sales_at_list_price": book_versions.sales_at_list_price,
    "site_type_sales": buying.site_type_sales,
    "snapshot_history": staff.snapshot_history,
    "staff_version_scenario": staff.staff_version_scenario,
    "top_books_by_copies": orders.top_books_by_copies,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeshelf", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"lakeshelf {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
