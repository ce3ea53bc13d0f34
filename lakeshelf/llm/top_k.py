"""The k vectors with the largest inner products for each query vector, exactly.

Queries go to the vectors in blocks of a fixed size.  Every task puts the
vectors it reads into a cover tree and searches it together with the block's
own tree (see :mod:`lakeshelf.llm.cover_tree`).  A first search among the block's
queries gives scores that a result must reach, so tasks return little else.
What a block's search finds is written before the next block is read, so the
driver holds one block, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.cover_tree import Best, Node, search
from lakeshelf.session import new_work_dir

#: Queries that are searched for at a time.
QUERY_BLOCK = 50_000
#: Queries of a block among which the first search looks for good scores.
FIRST_LOOK = 4_096


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _in_fewest_bits(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` as 32-bit numbers, which are compared faster, if no product with a vector of ``length`` is rounded."""
    longest = float(np.sqrt(np.square(vectors).sum(axis=1).max(initial=0.0)))
    return vectors.astype(np.float32) if max(longest, 1.0) * max(length, 1.0) < 2 ** 24 else vectors


def _searcher(tree: Node, length: float, size: int, ids: np.ndarray, worst: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(ids, k)
        best.worst = worst.copy()
        for batch in batches:
            search(tree, _in_fewest_bits(_matrix(batch.column("vector"), size), length), batch.column("id").to_numpy(), best)
        query, found, score = best.matches()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best matches.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose
    inner products stay below 2 ** 53.  Queries are the rows for which
    ``is_query`` holds; all rows but those with the query's own id are matched
    against them.  Ties go to smaller ids.  Repeated rows count once.  Vectors
    are compared with those of their own length; null ids, null or
    empty vectors and vectors with null components take no part.
    """
    rows = (vectors.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
            .select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"), F.size("vector").alias("length"), is_query.alias("asked")))
    folder = new_work_dir(vectors.sparkSession, "top-k")
    # Every block reads these rows again; dealt out by id, they keep all tasks equally busy.
    rows.repartition("id").write.parquet(f"{folder}/vectors")
    rows = vectors.sparkSession.read.schema(rows.schema).parquet(f"{folder}/vectors")
    counts = {r["length"]: r["n"] for r in rows.where("asked").groupBy("length").agg(F.countDistinct("id").alias("n")).collect()}
    matches = "query_id long, vec_id long, score long"
    for length, count in counts.items():
        same = rows.where(F.col("length") == length)
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            mine = same.where(F.col("asked") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "vector").dropDuplicates(["id"])
            table = mine.toArrow()
            ids = table.column("id").to_numpy()
            queries = _matrix(table.column("vector").combine_chunks(), length)
            longest = float(np.sqrt(np.square(queries).sum(axis=1).max()))
            queries = _in_fewest_bits(queries, 1.0)
            tree, best, seen = Node(queries, np.arange(len(ids))), Best(ids, k), 0
            # Few at first: until a query has k matches, everything counts as one.
            while seen < min(len(ids), FIRST_LOOK):
                few = slice(seen, min(max(4 * seen, 4 * k), FIRST_LOOK))
                search(tree, queries[few], ids[few], best)
                seen = few.stop
            (same.select("id", "vector").mapInArrow(_searcher(tree, longest, length, ids, best.worst, k), matches)
             .write.mode("append").parquet(f"{folder}/matches"))
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (vectors.sparkSession.read.schema(matches).parquet(f"{folder}/matches").distinct().withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
