"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result is
written as Parquet and read again by the next.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import decontamination, mixing, near_duplicates, queries, token_output, toxicity
from lakeshelf.session import new_work_dir, read_input


def _renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns ``_0``, ``_1``, ..., which no operator's own columns clash with, and these by name."""
    names = {name: f"_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(own).alias(name) for name, own in names.items()))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that a model of the ``toxic`` labels rejects."""
    rows, names = _renamed(docs)
    scored = toxicity.score(rows, queries.toxicity_model(spark, data_dir), text=names["text"])
    return _restored(scored.where(F.col("toxicity") < queries.TOXIC_FROM), names)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of each group of near-duplicates, and one row of each that repeats id and text."""
    rows, names = _renamed(docs)
    # Both keys are never null, so joining and dropping repeated rows share one exchange of the texts.
    groups = near_duplicates.near_duplicates(docs).where("first")
    first = groups.select(F.xxhash64("doc_id").alias("id_key"), "text_key").distinct()
    keyed = rows.withColumns({"id_key": F.xxhash64(names["doc_id"]), "text_key": F.xxhash64(names["text"])})
    return _restored(keyed.join(first, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"]), names)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that repeat ten words in a row of a benchmark item."""
    rows, names = _renamed(docs)
    found = decontamination.find_benchmark(rows, read_input(spark, data_dir, "benchmark"), text=names["text"])
    return _restored(found.where("n_hit = 0"), names)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out texts so that sources have their weights in the mix."""
    rows, names = _renamed(docs)
    mix = mixing.mix(rows, queries.SOURCE_WEIGHTS, key=names["doc_id"], text=names["text"], source=names["source"])
    return _restored(mixing.repeated(mix, names["text"]), names).withColumn("n_chars", F.length("text").cast("long"))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files; return each text's place and length in them, with a checksum."""
    path = new_work_dir(spark, "training-tokens")
    token_output.write_token_ids(docs, path, queries.tokenizer_path())
    return token_output.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs, folder = read_input(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
