"""The command line runs a job and writes its result."""

from lakeshelf.__main__ import JOBS, main
from tests.helpers import data_dir, line, scratch


def test_run_writes_the_result(spark):
    d = data_dir(spark, book_orders=[("1", 1, "C1", 1, 1, [line("B01", 1, 1)]), (None, None, None, None, None, None)])
    out = f"{scratch()}/count"
    assert main(["run", "orders_row_count", d, "--out", out]) == 0
    assert spark.read.parquet(out).first().row_count == 2


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)
