"""JSON-lines files: one record per line, with bad lines quarantined.

A line is good when it is one JSON object whose values fit the declared
schema; numeric fields must be JSON integers and array fields arrays of
objects.  Everything else -- blank lines, cut-off text, a quoted number, an
ISO time where epoch seconds belong -- is bad and goes to quarantine with its
file and line number instead of being loaded as NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.functions.json_paths import is_complete_json, json_members

CORRUPT = "_corrupt_record"


def parsed_line(line: Column, schema: T.StructType) -> Column:
    """``from_json`` into ``schema`` plus a corrupt-record field that holds the
    text of any line that does not fit it."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(line, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def classify_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Add ``_record`` (the parsed struct) and ``_good`` (true for a loadable line)."""
    line = F.col(line_col)
    record = parsed_line(line, schema)
    good = (line.isNotNull() & line.rlike(r"^\s*\{") & is_complete_json(line)
            & record.isNotNull() & record[CORRUPT].isNull())
    return lines.withColumn("_record", record).withColumn("_good", F.coalesce(good, F.lit(False)))


def good_records(classified: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    return (classified.where(F.col("_good"))
            .select(*keep, *[F.col("_record")[f.name].alias(f.name) for f in schema.fields]))


def bad_lines(classified: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    return classified.where(~F.col("_good")).select(*keep, line_col)


def _undeclared(names: Column, declared: list[str]) -> Column:
    return F.coalesce(F.exists(names, lambda name: ~name.isin(declared)), F.lit(False))


def rescue_lines(lines: DataFrame, schema: T.StructType, keep: list[str], line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records with all their values, lines that are no JSON object).

    A declared column is NULL where its value does not fit.  ``rescued`` holds
    the ``field`` and ``value`` (see :func:`json_members`) of each key that is not
    declared, has a value that does not fit, or holds objects with undeclared
    keys; it is sorted by field.  Only lines with such keys are parsed again.
    """
    line = F.col(line_col)
    parsed = lines.withColumn("_object", F.coalesce(line.rlike(r"^\s*\{") & is_complete_json(line), F.lit(False)))
    record = parsed_line(line, schema)
    sound = record[CORRUPT].isNull()
    values, odd = [], []
    for field in schema.fields:
        alone = parsed_line(line, T.StructType([field]))
        fits = sound | alone[CORRUPT].isNull()
        values.append(F.when(sound, record[field.name]).when(fits, alone[field.name]).alias(field.name))
        wrong = ~fits
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            objects = F.from_json(line, T.StructType([T.StructField(field.name, T.ArrayType(T.MapType(T.StringType(), T.StringType())))]))[field.name]
            names = field.dataType.elementType.fieldNames()
            wrong = wrong | F.coalesce(F.exists(objects, lambda o: _undeclared(F.map_keys(o), names)), F.lit(False))
        odd.append(F.when(wrong, F.lit(field.name)))
    odd_fields = F.array_compact(F.array(*odd))
    rescue = F.filter(json_members(line), lambda m: m["value"].isNotNull() & (~m["field"].isin(schema.fieldNames()) | F.array_contains(F.col("_odd"), m["field"])))
    none = F.array().cast("array<struct<field:string,value:string>>")
    needed = (F.size("_odd") > 0) | _undeclared(F.json_object_keys(line), schema.fieldNames())
    records = (parsed.where("_object").select(*keep, line_col, *values, odd_fields.alias("_odd"))
               .select(*keep, *schema.fieldNames(), F.when(needed, F.array_sort(rescue)).otherwise(none).alias("rescued")))
    return records, parsed.where(~F.col("_object")).select(*keep, line_col)


def read_line_files(spark: SparkSession, folder: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of a folder's files as ``(file_name, split, line)``, batch or as a file stream.

    Large files are read in splits by several tasks; ``split`` is the byte at
    which a line's split starts.  :func:`number_lines` turns it into line numbers.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"),
                                      F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def place_lines(lines: DataFrame) -> DataFrame:
    """Add ``place``, which rises by one from line to line of a split (batch only)."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def number_lines(placed: DataFrame) -> DataFrame:
    """Turn placed lines into ``(file_name, line_no, line)``.

    Line numbers start at 1; a final newline does not start another line, but
    blank lines inside the file are kept (they are bad records).  One small row
    per split says how many lines come before it, so the lines need no sorting.
    """
    splits = placed.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")
    return (placed.join(splits.select("file_name", "split", shift.alias("shift")), ["file_name", "split"])
            .select("file_name", (F.col("place") + F.col("shift")).cast("bigint").alias("line_no"), "line"))
