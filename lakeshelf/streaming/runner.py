"""Running streaming queries to completion and writing complete results."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.session import FileSystem, unique_name


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query that stops by itself (``availableNow``), then stop it.

    ``awaitTermination(timeout)`` returns False on timeout instead of raising,
    so the result is checked; a failed query re-raises its error.  The query
    is stopped in every case.
    """
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_s}s")
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    finally:
        query.stop()
    return query


def drain_and_stop(query: StreamingQuery) -> StreamingQuery:
    """For a timer-triggered query: process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def replace_table_each_batch(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces a catalog table's rows with the batch.

    Used with complete output mode, where every batch is the whole result:
    replaying a batch after a failure writes the same rows again, and the
    table keeps its definition and comment because only its rows change.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.insertInto(table, overwrite=True)
    return write


def batch_rows(query: StreamingQuery) -> list[tuple[int, int, str]]:
    """(batch id, input rows, batch timestamp) of the query's recent batches."""
    out = []
    for p in query.recentProgress:
        if p.numInputRows or p.batchId is not None:
            out.append((int(p.batchId), int(p.numInputRows), p.timestamp))
    return out


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Make ``rows`` the ``batch_id`` partition of ``table``; written again, they replace themselves."""
    view = unique_name("micro_batch")
    rows.createOrReplaceTempView(view)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    try:
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) "
                              f"SELECT {columns} FROM {view}")
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def append_each_batch_once(spark: SparkSession, table: str, transform: Callable[[DataFrame, int], DataFrame],
                           marker_dir: str, on_published: Callable[[int], None] | None = None
                           ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that transforms each micro-batch and appends it once.

    ``transform(batch, batch_id)`` returns the rows to publish.

    The transform runs as an ordinary batch query, so adaptive execution
    applies to it: joins choose broadcast or shuffle from the batch's real
    size and a hot key's partition is split, which a streaming plan cannot
    do.  Rows go to the ``batch_id`` partition of ``table`` with dynamic
    partition overwrite, and a marker is written once the batch is
    published; a batch replayed after a failure is skipped if its marker
    exists, and otherwise replaces its own partition instead of appending a
    second copy.  ``on_published(batch_id)`` runs after the write and before
    the marker, for per-batch bookkeeping that must also be idempotent.
    """
    fs = FileSystem(spark, marker_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        marker = f"{marker_dir}/{batch_id:020d}"
        if fs.exists(marker):
            return
        write_batch(transform(batch, batch_id), table, batch_id)
        if on_published is not None:
            on_published(batch_id)
        fs.write_text(marker, "")
    return write
