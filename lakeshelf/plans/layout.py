"""File layout of versioned tables: compaction and clustering.

Both rewrite the current rows as a new version (operation ``OPTIMIZE``), so
readers of older versions are undisturbed until retention removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.plans.snapshots import VersionedTable, target_file_count

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
#: Size of the row groups of compacted files; a reader's task takes whole row groups.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def compact(table: VersionedTable, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Rewrite the current version as fewer files of about ``target_bytes``.

    ``coalesce`` packs neighbouring input splits into each output task without
    a shuffle, so compaction reads and writes every byte once.  Each file has
    several row groups, so that more tasks than there are files can read them.
    """
    files = table.data_files()
    n = target_file_count(sum(size for _, size in files), target_bytes, len(files))
    return table.overwrite(table.read().coalesce(n), "OPTIMIZE", row_group_bytes=ROW_GROUP_BYTES)


def zorder_key(df: DataFrame, columns: list[str], bits: int = 8, relative_error: float = 0.001) -> Column:
    """A Z-order value interleaving the quantile buckets of numeric ``columns``.

    Bucket boundaries come from ``approxQuantile`` (a bounded list per
    column); each row's bucket numbers are interleaved bit by bit, so rows
    close in every column get close keys.  NULLs fall in bucket 0.
    """
    steps = 2 ** bits
    bounds = df.approxQuantile(columns, [i / steps for i in range(1, steps)], relative_error)
    buckets = []
    for c, b in zip(columns, bounds):
        edges = F.array(*[F.lit(x) for x in sorted(set(b))]) if b else F.array().cast("array<double>")
        buckets.append(F.coalesce(F.size(F.filter(edges, lambda e: e < F.col(c))), F.lit(0)).cast("long"))
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, bucket in enumerate(buckets):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)), bit * len(buckets) + i))
    return key


def cluster(table: VersionedTable, columns: list[str], target_bytes: int = DEFAULT_TARGET_BYTES,
            num_files: int | None = None) -> int:
    """Rewrite the current version so rows with close key values share files.

    One column: range-partition on it and sort each file, so file key ranges
    do not overlap (NULLs come first, together).  Several numeric columns:
    the same on their Z-order value.  Scans with a filter on the keys then
    skip files by their Parquet min/max statistics.
    """
    rows = table.read()
    files = table.data_files()
    n = num_files or target_file_count(sum(size for _, size in files), target_bytes)
    key = F.col(columns[0]) if len(columns) == 1 else zorder_key(rows, columns)
    laid_out = (rows.withColumn("__z", key).repartitionByRange(n, "__z")
                .sortWithinPartitions("__z").drop("__z"))
    return table.overwrite(laid_out, "OPTIMIZE")
