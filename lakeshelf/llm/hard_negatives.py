"""Hard negatives: for each anchor and each row like it, the closest rows of other labels within a window of scores.

Candidates are stored along a Hilbert curve, so rows with close components share
a block.  A zone map holds the least and greatest value of every component in a
block; with interval arithmetic they bound the inner products of an anchor with
all rows of the block.  Only blocks that can hold scores inside an anchor's
windows are read for it: first to find its positives, then its negatives.

Anchors are searched for in parts, those that are neighbours on the curve
together.  Each part's results are written before the next part is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import new_work_dir

#: Candidates of a block.
BLOCK_ROWS = 32_768
#: Anchors of a part, more by those of one block at most.
PART_ANCHORS = 8_192
#: Components, those that vary most, and bits of each that order the curve.
CURVE_COMPONENTS, CURVE_BITS = 8, 7
#: Rows that are compared at a time, of each side.
STEP = 1_024


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (one per row) whose coordinates are from 0 to 2 ** bits - 1.

    Rotations are undone bit by bit from the highest, then the Gray code is
    resolved (J. Skilling, Programming the Hilbert curve, 2004).
    """
    axes = points.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in axes:
            inverted = (axis >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(inverted, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(len(points), np.int64)
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ turned:
            index = index << 1 | axis >> bit & 1
    return index


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _bounds(vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point between ``least`` and ``most``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ least + down @ most, up @ most + down @ least


class Windows:
    """Windows of scores around anchors, and the ``k`` best rows found in each, ties going to smaller ids.

    Windows belong to ``anchor``, an index of ``ids``, ``labels`` and ``vectors``;
    each anchor has equally many, one after another.  Rows count if their label is
    the anchor's own (``alike``) or another one.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, alike: bool, k: int):
        self.ids, self.labels, self.vectors, self.alike, self.k = ids, labels, vectors, alike, k
        self.low, self.high = low.astype(np.float64), high.astype(np.float64)  # one row per anchor
        self.window = self.found = np.zeros(0, np.int64)
        self.score = np.zeros(0)

    def open(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Anchors with a window that rows between ``least`` and ``most`` can reach."""
        lowest, highest = _bounds(self.vectors, least, most)
        return np.flatnonzero(((highest[:, None] >= self.low) & (lowest[:, None] <= self.high)).any(axis=1))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search rows of one block."""
        if not len(ids):
            return
        reached = self.open(vectors.min(axis=0), vectors.max(axis=0))
        for start in range(0, len(ids), STEP):
            part = slice(start, start + STEP)
            order = np.argsort(ids[part], kind="stable")
            own_ids, own_labels, own_vectors = (x[part][order] for x in (ids, labels, vectors))
            for first in range(0, len(reached), STEP):
                self._compare(reached[first:first + STEP], own_ids, own_labels, own_vectors)

    def _compare(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[anchors] @ vectors.T
        fits = ((self.labels[anchors, None] == labels) == self.alike) & (self.ids[anchors, None] != ids)
        # Scores are whole numbers; ids, which rise from column to column, decide between equal ones.
        ranked = scores * len(ids) - np.arange(len(ids))
        taken = min(self.k, len(ids))
        found = []
        for w in range(self.low.shape[1]):
            inside = fits & (scores >= self.low[anchors, w, None]) & (scores <= self.high[anchors, w, None])
            some = np.flatnonzero(inside.any(axis=1))
            best = np.argpartition(np.where(inside[some], -ranked[some], np.inf), taken - 1, axis=1)[:, :taken]
            row, column = np.repeat(some, taken), best.ravel()
            row, column = row[inside[row, column]], column[inside[row, column]]
            found.append((anchors[row] * self.low.shape[1] + w, ids[column], scores[row, column]))
        self._keep(*(np.concatenate(x) for x in zip(*found)))

    def _keep(self, window: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        if not len(window):
            return
        again = np.isin(self.window, window)
        rest = self.window[~again], self.found[~again], self.score[~again]
        window, found, score = (np.concatenate(x) for x in ((self.window[again], window), (self.found[again], found), (self.score[again], score)))
        order = np.lexsort((found, -score, window))
        window, found, score = window[order], found[order], score[order]
        new = np.append(True, (window[1:] != window[:-1]) | (found[1:] != found[:-1]) | (score[1:] != score[:-1]))
        window, found, score = window[new], found[new], score[new]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept, last = place < self.k, place == self.k - 1
        # A full window takes nothing below its last row any more.
        self.low.flat[window[last]] = np.maximum(self.low.flat[window[last]], score[last])
        self.window, self.found, self.score = (np.concatenate(x) for x in zip(rest, (window[kept], found[kept], score[kept])))


def _searcher(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows.add(batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector")))
        yield pa.RecordBatch.from_arrays([pa.array(windows.window), pa.array(windows.found), pa.array(windows.score.astype(np.int64))],
                                         ["window", "found", "score"])
    return run


def _zone_filter(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zones = zip(_matrix(batch.column("least")), _matrix(batch.column("most")))
            yield batch.select(["block"]).filter(pa.array([len(windows.open(*zone)) > 0 for zone in zones], pa.bool_()))
    return run


def _search(blocks: DataFrame, zones: DataFrame, windows: Windows, few: pa.Table) -> DataFrame:
    """The ``k`` best rows in each window: ``window``, ``rank``, ``found``, ``score``."""
    # What the first anchors give raises the scores that others must reach.
    trial = Windows(windows.ids, windows.labels, windows.vectors, windows.low, windows.high, windows.alike, windows.k)
    trial.add(few.column("id").to_numpy(), few.column("label").to_numpy(), _matrix(few.column("vector")))
    windows.low = trial.low
    # One number per block to read, as Spark itself keeps for every file.
    chosen = [row["block"] for row in zones.mapInArrow(_zone_filter(windows), "block int").collect()]
    found = blocks.where(F.col("block").isin(chosen)).select("id", "label", "vector").mapInArrow(_searcher(windows), "window long, found long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= windows.k)


def write_blocks(rows: DataFrame, length: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``id``, ``label``, ``vector`` and ``asked`` along a Hilbert curve; return them by block, and the blocks' zone maps."""
    spark, parts = rows.sparkSession, [F.col("vector")[i] for i in range(length)]
    spread = rows.agg(F.count("*"), F.array(*map(F.min, parts)), F.array(*map(F.max, parts)), F.array(*map(F.stddev_pop, parts))).first()
    number, least, most = spread[0], np.array(spread[1], float), np.array(spread[2], float)
    axes = np.argsort(-np.array(spread[3], float), kind="stable")[:CURVE_COMPONENTS]
    scale = ((1 << CURVE_BITS) - 1) / np.maximum(most - least, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (_matrix(batch.column("vector")) - least) * scale
            yield batch.append_column("curve", pa.array(hilbert_index(points[:, axes], CURVE_BITS)))

    # Ids spread equal vectors over several blocks.
    (rows.mapInArrow(place, "id long, label long, vector array<long>, asked boolean, curve long")
     .repartitionByRange(max(-(-number // BLOCK_ROWS), 1), "curve", "id").withColumn("block", F.spark_partition_id())
     .write.partitionBy("block").parquet(path))
    blocks = spark.read.parquet(path)
    zones = blocks.groupBy("block").agg(F.count_if("asked").alias("anchors"), F.array(*map(F.min, parts)).alias("least"), F.array(*map(F.max, parts)).alias("most"))
    zones.write.parquet(f"{path}-zones")
    return blocks, spark.read.parquet(f"{path}-zones")


def _anchor_parts(zones: DataFrame) -> Iterator[list[int]]:
    """Neighbouring blocks that have ``PART_ANCHORS`` anchors together."""
    part, size = [], 0
    for block, anchors in zones.where("anchors > 0").select("block", "anchors").orderBy("block").collect():
        part, size = [*part, block], size + anchors
        if size >= PART_ANCHORS:
            yield part
            part, size = [], 0
    if part:
        yield part


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """Mine negatives that score ``lowest`` to ``highest`` percent of a positive's score with the anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers
    whose inner products stay below 2 ** 43.  An anchor's positives are the
    ``positives`` other rows of its label with the largest inner products; for each,
    the first ``negatives`` rows of other labels within the window are returned:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.  Ties go to smaller ids.

    Rows with a null id or label, and vectors that are null, empty or hold a null,
    take no part.  Vectors are compared with those of their own length.  Repeated
    rows count once; of anchors that share an id, the one of least label and vector
    is used.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard-negatives")
    rows = (vectors.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("asked")))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    written = []
    for length, in rows.where("asked").select(F.size("vector")).distinct().collect():
        blocks, zones = write_blocks(rows.where(F.size("vector") == length), length, f"{folder}/blocks-{length}")
        for part in _anchor_parts(zones):
            asked = blocks.where(F.col("block").isin(part) & F.col("asked")).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            anchors = asked.select("id", "row.*").orderBy("id").toArrow()
            ids, labels, points = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
            few, any_score = anchors.slice(0, STEP), np.full((len(ids), 1), np.inf)

            found = _search(blocks, zones, Windows(ids, labels, points, -any_score, any_score, True, positives), few).toArrow()
            # A window for each of an anchor's positives; those of missing ones are empty.
            place = found.column("window").to_numpy() * positives + found.column("rank").to_numpy() - 1
            score, named = (np.zeros(len(ids) * positives, np.int64) for _ in range(2))
            score[place], named[place] = found.column("score").to_numpy(), found.column("found").to_numpy()
            low, high = np.full(len(score), np.inf), np.full(len(score), -np.inf)
            low[place], high[place] = -(-lowest * score[place] // 100), highest * score[place] // 100

            windows = Windows(ids, labels, points, low.reshape(-1, positives), high.reshape(-1, positives), False, negatives)
            pairs = spark.createDataFrame(pa.table({"pair": place, "anchor_id": ids[place // positives], "positive_id": named[place], "positive_score": score[place]}))
            written.append(f"{folder}/part-{len(written)}")
            (_search(blocks, zones, windows, few).join(pairs, F.col("window") == F.col("pair"))
             .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
             .write.parquet(written[-1]))
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
