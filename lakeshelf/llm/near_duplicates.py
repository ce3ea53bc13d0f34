"""Groups of near-duplicate texts, found by SetSketch registers and confirmed on full shingle sets.

1. Every text's shingle set is sketched; bands of registers are bucket keys.
2. Texts that share buckets, directly or through others, form a family.  All
   links are inside families, and most texts are in none.
3. Each family's full shingle sets meet in one task, or in one task per pair of
   parts if the family is large.  There, registers give the likeliest similarity
   of two sets, and pairs near the threshold or above it are compared in full.
   Sets that are already linked through others are not compared again, so a
   group of many copies takes about one comparison per copy.

Texts with equal sets count as one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm import set_sketch
from lakeshelf.llm.components import components
from lakeshelf.session import new_work_dir

#: Percent of the union that the intersection of two linked sets has at least.
THRESHOLD = 75
#: Estimates this far below the threshold, over five standard errors, are not compared in full.
MARGIN = 0.2
#: Words of 64 bits in the filter for texts of families.
FILTER_WORDS = 1 << 18
#: Shingles of a family, or of a part of it, that a task holds.
PART_SHINGLES = 2_000_000


def _set_key(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, rows, filled = [], [], [], []
        for text in batch.column("text"):
            hashes = set_sketch.shingles(text.as_py())
            sizes.append(len(hashes))
            keys.append(_set_key(hashes) if len(hashes) else None)
            if len(hashes):
                rows.append(set_sketch.registers(hashes))
        bands = iter(set_sketch.bands(np.array(rows)) if rows else ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array([next(bands) if n else None for n in sizes], pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set", "bands"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that stand for their sets, as bytes."""
    for batch in batches:
        found = [set_sketch.shingles(t.as_py()) for t in batch.column("text")]
        own = pa.array([_set_key(h) == s.as_py() for h, s in zip(found, batch.column("set"))], pa.bool_())
        columns = [batch.column("family"), batch.column("part"), batch.column("set"), pa.array([h.tobytes() for h in found], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["family", "part", "set", "shingles"]).filter(own)


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Number of the group that each set belongs to, groups being joined by similar pairs."""
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    size = np.array([len(s) for s in sets])
    rows = np.array([set_sketch.registers(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    local = np.split(flat, np.cumsum(size)[:-1])
    present = np.zeros(flat.max() + 1, bool)
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        rest = rest[100 * np.minimum(size[rest], size[i]) >= THRESHOLD * np.maximum(size[rest], size[i])]
        if not len(rest):
            continue
        larger, equal = (rows[rest] > rows[i]).sum(axis=1), (rows[rest] == rows[i]).sum(axis=1)
        smaller = set_sketch.REGISTERS - larger - equal
        rest = rest[set_sketch.reaches(THRESHOLD / 100 - MARGIN, larger, equal, smaller, size[rest], size[i])]
        if not len(rest):
            continue
        present[local[i]] = True
        starts = np.cumsum(size[rest]) - size[rest]
        shared = np.add.reduceat(present[np.concatenate([local[j] for j in rest])].astype(np.int64), starts)
        present[local[i]] = False
        linked = rest[100 * shared >= THRESHOLD * (size[rest] + size[i] - shared)]
        group[np.isin(group, group[linked])] = group[i]
    return group


def _link(family: pd.DataFrame) -> pd.DataFrame:
    family = family.drop_duplicates("set")
    group = link_sets([np.frombuffer(s, np.uint64) for s in family["shingles"]])
    first = family["set"].groupby(group).transform("min")
    return pd.DataFrame({"a": family["set"], "b": first})[lambda links: links["a"] != links["b"]]


def _among(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Texts whose ``text_key`` may be among ``keys``, found without moving them.

    Keys set bits of a filter that has ``FILTER_WORDS`` words at most.  Other texts
    whose bit is set pass too; the more keys, the more of them.
    """
    word = F.pmod(F.shiftright("text_key", 6), F.lit(FILTER_WORDS))
    filled = keys.groupBy(word.alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(text_key & 63)))").alias("_bits"))
    return texts.join(F.broadcast(filled), (word == F.col("_word")) & F.expr("shiftright(_bits, int(text_key & 63)) & 1 = 1"), "left_semi")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose sets of five-word shingles have 75 % or more of their union in common.

    Returns per row ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the least id of all texts linked with it, directly or
    through others) and ``first`` (whether the row is the one to keep of its
    group; rows that repeat both id and text agree in it).  Texts without words
    are linked with nothing.  A null id counts as larger than all others.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    texts.mapInArrow(_sketch, "doc_id long, text_key long, n_shingles long, set long, bands array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    entries = sketches.where("set is not null").select("set", F.explode("bands").alias("bucket"))
    shared = (entries.groupBy("bucket").agg(F.min("set").alias("least"), F.max("set").alias("most"))
              .where("least <> most").select(F.col("bucket").alias("_bucket"), "least"))
    meeting = entries.join(shared, F.col("bucket") == F.col("_bucket")).where("set <> least").select(F.col("set").alias("a"), F.col("least").alias("b"))
    families = components(meeting)

    # One text stands for each set; large families are dealt out in pairs of parts.
    members = (sketches.join(families, F.col("set") == F.col("node"))
               .groupBy("set").agg(F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("of"), F.first("component").alias("family")))
    members.select("set", "family", "of.*").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    parts = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts")).withColumnRenamed("family", "_family")
    own, other = F.pmod(F.xxhash64("set"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = (members.join(parts, F.col("family") == F.col("_family")).select("*", own.alias("own"), other)
             .where("parts = 1 or own <> other")
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "set", "family",
                     F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("part")))
    # Rows that repeat an id and text are alike and needed once.
    links = (_among(texts, members.select("text_key")).join(dealt, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
             .dropDuplicates(["doc_id", "text_key", "part"])
             .select("family", "part", "set", "text").mapInArrow(_gather, "family long, part string, set long, shingles binary")
             .groupBy("family", "part").applyInPandas(_link, "a long, b long"))
    groups = components(links)

    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = (sketches.drop("bands").join(groups, F.col("set") == F.col("node"), "left")
            .withColumn("group", F.coalesce("component", "set")).drop("node", "component"))
    least = rows.where("group is not null").groupBy("group").agg(F.min(row).alias("least")).withColumnRenamed("group", "_group")
    return (rows.join(least, F.col("group") == F.col("_group"), "left")
            .select("doc_id", "text_key", "n_shingles", F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
                    (F.col("_group").isNull() | (F.col("least") == row)).alias("first")))
