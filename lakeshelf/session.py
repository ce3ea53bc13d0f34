"""Session-level helpers: the shared work folder, file-system calls and inputs.

Every job that writes tables, checkpoints or streaming state does so below the
folder the cluster names in ``spark.checkpoint.dir``, so that the files are on
shared storage and survive the loss of an executor.  The setting is read from
the session; only a local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local session (tests, notebooks) that lacks the setting gets a fresh
    folder; a cluster session without it is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakeshelf jobs")
    folder = tempfile.mkdtemp(prefix="lakeshelf-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared root for one job run."""
    return f"{shared_root(spark)}/lakeshelf/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name, for tables and views made by one run."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(sf_dir, name))


def create_work_database(spark: SparkSession, work_dir: str, label: str = "lakeshelf") -> str:
    """Create a database whose managed tables live below ``work_dir``."""
    name = unique_name(label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_dir}/warehouse'")
    return name


class FileSystem:
    """Thin access to the Hadoop file system of a path, for metadata calls only.

    Table rows never pass through here; this lists, checks, creates small
    metadata files and removes folders a job created itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = self._jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._p(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self._p(path)))

    def data_files(self, path: str) -> list[tuple[str, int]]:
        """Data files directly below ``path`` (hidden and marker files skipped)."""
        if not self.exists(path):
            return []
        out = []
        for s in self.fs.listStatus(self._p(path)):
            name = str(s.getPath().getName())
            if s.isFile() and not name.startswith(("_", ".")):
                out.append((str(s.getPath().toString()), int(s.getLen())))
        return sorted(out)

    def total_bytes(self, path: str) -> int:
        return sum(size for _, size in self.data_files(path))

    def write_text(self, path: str, text: str) -> None:
        """Create a small metadata file; fails if it already exists."""
        out = self.fs.create(self._p(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self._p(src), self._p(dst)))

    def delete_created(self, path: str) -> bool:
        """Remove a folder that the calling job created in this run."""
        return bool(self.fs.delete(self._p(path), True))
