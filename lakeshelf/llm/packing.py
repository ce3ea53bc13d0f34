"""Packs tokenized texts into sequences of a fixed length, cutting only texts that are longer.

Pieces are placed by best fit, longest first: each goes where it leaves the
smallest gap.  All pieces of one length are placed in the same step:

1. Spark sorts the pieces by length, in ranges, and numbers them.
2. A step finds the next larger gap for the pieces of a length.  Where more
   pieces want a gap than there are gaps of that size, those of lowest number
   get it and the others look for the next one, or open new sequences.  The gaps
   that are left serve the next step.
3. Every piece finds its place by its length and number.

Pieces of one length are interchangeable, and so are gaps of one size, so steps
handle runs of them: there are no more lengths, sizes and steps than a sequence
has tokens, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.token_output import byte_letters
from lakeshelf.session import new_work_dir

#: Tokens of a sequence.
CAPACITY = 1024
#: Pieces of text whose ids a worker remembers, and their greatest length.
REMEMBERED = 1_200_000
LONGEST_REMEMBERED = 100

_PIECES = "doc_id long, piece int, start long, length int, ids binary"


class PieceEncoder(dict):
    """Ids by piece of text, as bytes, for byte-level vocabularies that keep white space.

    Such tokenizers join white space to what follows it, never to what precedes
    it, so a text can be cut before each run of white space and every distinct
    piece be encoded once.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.letters = Tokenizer.from_file(tokenizer_path), byte_letters()
        self.pieces = re.compile(r"\s*\S+|\s+").findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        line, word = ("\n", piece[1:]) if piece[0] == "\n" else ("", piece)
        word = word.rstrip(",.")
        mark = piece[len(line) + len(word):]
        if not word.lstrip(" ").isalpha() or word.startswith("  "):
            found = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        elif line or mark:
            # A line end before a word, a word and the marks after it are encoded independently.
            found = b"".join(self[part] for part in (line, word, mark) if part)
        else:
            ids = [token.id for token in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.pieces(text)))


def _worker_encoder(tokenizer_path: str) -> PieceEncoder:
    """The worker process's encoder, kept in ``sys`` for its later tasks."""
    kept = vars(sys).setdefault("_piece_encoders", {})
    if tokenizer_path not in kept:
        kept[tokenizer_path] = PieceEncoder(tokenizer_path)
    return kept[tokenizer_path]


def _cutter(tokenizer_path: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _worker_encoder(tokenizer_path), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                size = len(ids) // 4
                stops = range(size % capacity or capacity, size + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(stop - capacity, 0) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
            columns = zip(*rows) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])
    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and cut those with more than ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the text before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  All
    pieces but a text's first are full.  ``end_id`` follows each text; null texts
    count as empty; repeated rows and rows without an id have pieces of their own.
    """
    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_cutter(tokenizer_path, end_id, capacity), _PIECES))


def best_fit(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; yield runs of placed pieces.

    A run is ``(length, first, last, per_sequence, sequence, offset)``: pieces are
    numbered from 0 within their length, and the run's pieces lie side by side,
    ``per_sequence`` in each sequence from ``sequence`` on, starting at ``offset``.
    """
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, number of sequences
    opened = 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            wanted = counts[length] - placed
            fit = bisect_left(gaps, (length,))
            if fit < len(gaps):
                size, sequence, number = gaps.pop(fit)
            else:
                size, sequence, number = capacity, opened, -(-wanted // (capacity // length))
                opened += number
            per = size // length
            taken = min(wanted, per * number)
            full, some = divmod(taken, per)
            yield length, placed, placed + taken - 1, per, sequence, capacity - size
            placed += taken
            rest = [(size - per * length, sequence, full), (size - some * length, sequence + full, int(some > 0)),
                    (size, sequence + full + (some > 0), number - full - (some > 0))]
            for gap in rest:
                if gap[0] and gap[2]:
                    insort(gaps, gap)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place in sequences of ``capacity`` tokens.

    ``pieces`` has ``length``, from 1 to ``capacity``; its other columns are kept.
    Places in a sequence follow each other without gaps from 0.
    """
    spark, folder = pieces.sparkSession, new_work_dir(pieces.sparkSession, "packing")
    names = pieces.columns
    # Row numbers, as they are before sorting, spread pieces of a very common length over several ranges.
    (pieces.toDF(*(f"_{i}" for i in range(len(names)))).withColumn("length", F.col(f"_{names.index('length')}")).withColumn("row", F.monotonically_increasing_id())
     .repartitionByRange(F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row").drop("row")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(folder))
    ordered = spark.read.parquet(folder)

    counts = {row["length"]: row["count"] for row in ordered.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths {min(counts)} to {max(counts)} are not within 1 to {capacity}")
    runs = spark.createDataFrame(list(best_fit(counts, capacity)), "run_length int, first long, last long, per long, sequence long, at long")

    # Numbers within a length: those of a range start after the pieces of equal length in earlier ranges.
    part = F.shiftright("place", 33)
    heads = ordered.groupBy(part.alias("part"), "length").agg(F.count("*").alias("n"), F.min("place").alias("head"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select("part", F.col("length").alias("head_length"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("head")).alias("shift"))
    number = F.col("place") + F.col("shift")
    numbered = (ordered.withColumn("own_part", part).join(heads, (F.col("own_part") == F.col("part")) & (F.col("length") == F.col("head_length")))
                .withColumn("number", number))
    inside = F.col("number") - F.col("first")
    # Runs are at most some thousand rows, see above.
    return (numbered.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & F.col("number").between(F.col("first"), F.col("last")))
            .select(*(F.col(f"_{i}").alias(name) for i, name in enumerate(names)),
                    (F.col("sequence") + F.floor(inside / F.col("per"))).alias("sequence_id"),
                    (F.col("at") + inside % F.col("per") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences of packed pieces with their ``ids``: ``sequence_id``, ``lengths`` of its pieces, and all ``ids`` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", F.hex("ids").alias("ids"))))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.length").alias("lengths"), F.unhex(F.array_join("parts.ids", "")).alias("ids")))
