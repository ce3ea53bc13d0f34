"""A manifest of a table as a Merkle tree: one digest for all rows, and a proof for each row.

Every group of rows has a tree of its own over the rows' digests in order of
their ids; a last tree joins the groups.  Every ``FAN`` neighbours have a common
parent.

Rows are not sorted to find their places.  The ids of each group are merged into
bitmaps of 64 ids, of which only those with ids exist, and a directory holds how
many ids come before each bitmap.  A row's place is the directory's number plus
the ids before its own in its bitmap.

A task then holds the digests of ``FAN ** LEVELS`` neighbours in an array, each at
its place, and reduces several levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.session import new_work_dir

#: Nodes with a common parent.
FAN = 3
#: Levels that a task reduces at once.
LEVELS = 8
#: Bits of an id, or of a bitmap's number, that one part of the directory covers.
PART_BITS = 12

_PATH = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_SIDES = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*values: str | Column) -> Column:
    """SHA-256 (lower-case hex) of text and whole numbers: ``-`` for null, else the count of UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: str | Column, path: str = "path") -> Column:
    """The root that a row's digest and its proof's path lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def _before(counts: DataFrame, bits: int) -> DataFrame:
    """Add ``before``, the sum of ``n`` over smaller ``at`` of the same ``tree``; ``at`` has up to ``bits`` bits and is not negative."""
    smaller = Window.partitionBy("tree", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = (counts.withColumn("part", F.shiftright("at", PART_BITS))
              .withColumn("before", F.coalesce(F.sum("n").over(smaller), F.lit(0))))
    if bits <= PART_BITS:
        return inside.drop("part")
    parts = _before(inside.groupBy("tree", F.col("part").alias("at")).agg(F.sum("n").alias("n")), bits - PART_BITS)
    parts = parts.select("tree", F.col("at").alias("part"), F.col("before").alias("earlier"))
    return inside.join(parts, ["tree", "part"]).withColumn("before", F.col("before") + F.col("earlier")).drop("part", "earlier")


def _numbered(groups: DataFrame, folder: str) -> DataFrame:
    """Add ``number``, from 0 in order of ``tree``."""
    (groups.repartitionByRange("tree").sortWithinPartitions("tree")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    groups = groups.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    parts = groups.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("head"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = parts.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("head")).alias("shift"))
    return groups.join(shift, "part").withColumn("number", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _places(rows: DataFrame, folder: str) -> DataFrame:
    """Replace ``tree`` and ``id`` by the tree's number, its ``size``, and the row's ``place`` among its distinct ids."""
    spark = rows.sparkSession
    word = F.shiftright("id", 6)
    (rows.groupBy("tree", word.alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("ids"))
     .withColumn("n", F.bit_count("ids").cast("long")).write.parquet(f"{folder}/bitmaps"))
    bitmaps = spark.read.parquet(f"{folder}/bitmaps")
    least, most = (value or 0 for value in bitmaps.agg(F.min("at"), F.max("at")).first())
    groups = _numbered(bitmaps.groupBy("tree").agg(F.sum("n").alias("size")), f"{folder}/groups")
    directory = (_before(bitmaps.withColumn("at", F.col("at") - least), (most - least).bit_length()).join(groups, "tree")
                 .select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "ids", "before", "number", "size"))
    return (rows.join(directory, (F.col("tree") == F.col("_tree")) & (word - least == F.col("_at")))
            .withColumn("place", F.expr("before + bit_count(shiftleft(ids, int(63 - (id & 63)))) - 1"))
            .drop("tree", "_tree", "_at", "id", "ids", "before").withColumnRenamed("number", "tree"))


def _levels(nodes: pa.Table) -> list[list[str]]:
    """Digests of a task's nodes, each at its place, then those of all levels above."""
    size, span = nodes.column("size")[0].as_py(), FAN ** LEVELS
    slots = [""] * nodes.num_rows
    for place, digest in zip(nodes.column("place").to_pylist(), nodes.column("digest").to_pylist()):
        slots[place % span] = digest
    levels = [slots]
    while len(levels[-1]) > 1 or (size > span and len(levels) <= LEVELS):
        last = levels[-1]
        levels.append([hashlib.sha256("".join(last[i:i + FAN]).encode()).hexdigest() for i in range(0, len(last), FAN)])
    return levels


def _parent(nodes: pa.Table) -> pa.Table:
    span = FAN ** LEVELS
    first = {name: nodes.column(name)[0].as_py() for name in ("tree", "size", "place")}
    return pa.table({"tree": [first["tree"]], "size": [-(-first["size"] // span)], "place": [first["place"] // span], "digest": _levels(nodes)[-1]})


def _prover(names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        """Each node's path: what stands left and right of it and of its ancestors among their siblings."""
        upper = above.column("path")[0].as_py()
        levels = [[{"left": "".join(level[i - i % FAN:i]), "right": "".join(level[i + 1:i - i % FAN + FAN])} for i in range(len(level))]
                  for level in (_levels(nodes)[:-1] if nodes.num_rows else [])]
        paths = [[level[place % FAN ** LEVELS // FAN ** k] for k, level in enumerate(levels)] + upper for place in nodes.column("place").to_pylist()]
        return nodes.select(names).append_column("path", pa.array(paths, pa.list_(_SIDES)))
    return prove


def _grouped(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FAN ** LEVELS}"))


def _reduce(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes``, and above them one written table for every ``LEVELS`` levels, the last with one node per tree."""
    spark, tables = nodes.sparkSession, [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while len(tables) == 1 or size > 1:
        (_grouped(tables[-1].select("tree", "size", "place", "digest")).groupBy("tree", "block")
         .applyInArrow(_parent, "tree long, size long, place long, digest string").write.parquet(f"{folder}/{len(tables)}"))
        tables.append(spark.read.parquet(f"{folder}/{len(tables)}"))
        size = -(-size // FAN ** LEVELS)
    return tables


def _prove(tables: list[DataFrame], path: DataFrame) -> DataFrame:
    """Add ``path`` to the lowest of ``tables``, given the ``path`` of each ``tree``'s root."""
    above = path.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(tables[:-1]):
        schema = T.StructType([*nodes.schema.fields, T.StructField("path", _PATH)])
        upper = above.select("tree", F.col("place").alias("block"), "path")
        above = (_grouped(nodes).groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))
                 .applyInArrow(_prover(nodes.columns), schema))
    return above


def manifest(rows: DataFrame, group: str, key: str, digest: str, keep: list[str]) -> DataFrame:
    """Return the columns ``keep`` with ``digest``, ``path``, ``subroot`` and ``root`` for every row.

    ``digest`` is a column of SHA-256 digests in hex, see :func:`row_digest`.
    Trees follow text order (bytes of UTF-8) of ``group`` and number order of
    ``key``, null first.  :func:`fold` leads from a digest and its path to the root.

    A leaf is an id of a group: of rows that share both, also of those without
    an id, the one with the least digest (then the least kept values) stands
    for all and is returned.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "manifest")
    # A tree's name is never null, so that joins find it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    number = F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63))
    leaf = F.struct(F.col(digest).alias("digest"), *(F.col(name).alias(f"_{i}") for i, name in enumerate(keep)))
    (_places(rows.select(tree.alias("tree"), number.alias("id"), leaf.alias("leaf")), folder)
     .groupBy("tree", "size", "place").agg(F.min("leaf").alias("leaf")).select("tree", "size", "place", "leaf.*").write.parquet(f"{folder}/leaves"))

    trees = _reduce(spark.read.parquet(f"{folder}/leaves"), f"{folder}/trees")
    subroots = trees[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(trees[-1].count()).cast("long").alias("size"),
                                F.col("tree").alias("place"), "digest")
    top = _reduce(subroots, f"{folder}/top")
    root = top[-1].first()
    start = spark.createDataFrame([(0, [])], T.StructType([T.StructField("tree", T.LongType()), T.StructField("path", _PATH)]))
    _prove(top, start).select(F.col("place").alias("tree"), "path", F.col("digest").alias("subroot")).write.parquet(f"{folder}/subroots")
    groups = spark.read.parquet(f"{folder}/subroots")
    return (_prove(trees, groups.select("tree", "path")).join(groups.select("tree", "subroot"), "tree")
            .select(*(F.col(f"_{i}").alias(name) for i, name in enumerate(keep)), F.col("digest").alias(digest), "path", "subroot",
                    F.lit(root and root["digest"]).alias("root")))
