"""Incremental file ingestion: each arriving file is loaded exactly once.

The file source records which files each micro-batch read in its checkpoint,
and the sink commits batches atomically, so a stopped job resumes where it
left off and a restart with no new files adds nothing.  Streaming needs a
schema up front: it is inferred once from the files present at the first run
and saved beside the checkpoint, so later runs read the same columns even if
a new file would infer differently.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.session import FileSystem


def remembered_schema(spark: SparkSession, source_dir: str, schema_file: str, fmt: str = "parquet") -> T.StructType:
    """The schema saved at ``schema_file``, inferred from ``source_dir`` on first use."""
    fs = FileSystem(spark, schema_file)
    if fs.exists(schema_file):
        return T.StructType.fromJson(json.loads(fs.read_text(schema_file)))
    schema = spark.read.format(fmt).load(source_dir).schema
    fs.write_text(schema_file, schema.json())
    return schema


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def stamp_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival_time`` (when the batch ran) and ``source_file`` (full path of the row's file)."""
    return df.select("*", F.current_timestamp().alias("arrival_time"),
                     F.col("_metadata.file_path").alias("source_file"))


def append_stream(df: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream into a Parquet catalog table with exactly-once batches."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)
