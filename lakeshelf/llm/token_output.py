"""Token ids of a corpus as Simple-8b files that training jobs can read in any order.

Texts are encoded in order of their id and packed into chunks.  A file row is a
chunk: the ids of its texts one after another as 64-bit words, how many ids each
text has, and how many ids its file holds before it.  The files are Parquet, so
Spark commits them whole, also when executors are lost or tasks run twice.
"""

from __future__ import annotations

import os
import struct
import sys
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.simple8b import Packed, pack, unpack

#: Ids per chunk; a longer text is a chunk of its own.
CHUNK = 1 << 18
#: Words whose ids a worker remembers.
REMEMBERED = 1_200_000

_CHUNKS = """shard int, chunk int, before long, size long, doc_ids array<long>, lengths array<long>,
    words binary, starts binary, escapes binary"""


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable Latin-1 as it is, others from U+0100 on."""
    plain = {b for b in range(256) if chr(b).isprintable() and b != 0x20}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


class WordEncoder(dict):
    """Ids by piece of text without blanks, as bytes; each piece is encoded once while it is remembered.

    Tokenizers that drop white space encode such pieces independently of each
    other.  Where they also lower case and take runs of letters by themselves, a
    word and the commas or full stops after it are looked up separately, and new
    words go straight to the vocabulary's merges.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        steps = str(self.tokenizer.normalizer) + str(self.tokenizer.pre_tokenizer)
        self.by_letters = all(s in steps for s in ("Lowercase()", "|[\\p{L}]+|", "ByteLevel(add_prefix_space=False"))
        self.letters = byte_letters()

    def _word(self, word: str) -> bytes:
        """Ids of a word of letters only."""
        known = self.get(word)
        if known is None:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            known = self[word] = struct.pack(f"<{len(merged := self.tokenizer.model.tokenize(letters))}I", *[token.id for token in merged])
        return known

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        word = piece.rstrip(",.")
        lower = word.lower()
        # A capital sigma's lower case depends on its neighbours in Python only.
        if self.by_letters and lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            found = self._word(lower)
            if len(word) < len(piece):
                found += self[piece[len(word):]]
        else:
            found = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _worker_encoder(tokenizer_path: str) -> WordEncoder:
    """The worker process's encoder, which later tasks use again.

    It is kept in ``sys``, as this module's own variables come anew with each task.
    """
    kept = vars(sys).setdefault("_word_encoders", {})
    if tokenizer_path not in kept:
        kept[tokenizer_path] = WordEncoder(tokenizer_path)
    return kept[tokenizer_path]


def _encoder(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _worker_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        shard, chunk, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal chunk, before
            packed = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = {"shard": shard, "chunk": chunk, "before": before, "size": packed.size, "doc_ids": doc_ids,
                   "lengths": [len(b) // 4 for b in ids], "words": packed.words.astype("<u8").tobytes(),
                   "starts": packed.starts.astype("<i8").tobytes(), "escapes": packed.escapes.astype("<u8").tobytes()}
            chunk, before = chunk + 1, before + packed.size
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("before", pa.int64()), ("size", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("words", pa.binary()), ("starts", pa.binary()), ("escapes", pa.binary())])
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                encoded = encoder.encode(text.as_py() or "") + end
                if ids and waiting + len(encoded) > CHUNK * 4:
                    yield close()
                    doc_ids, ids, waiting = [], [], 0
                doc_ids.append(doc_id.as_py())
                ids.append(encoded)
                waiting += len(encoded)
        if ids:
            yield close()
    return encode


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                    key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, in order of its id, and write the chunks to ``path``.

    ``end_id`` follows each text; null texts count as empty.  Rows with a null
    id come first; rows that share an id are ordered by a hash of their text.
    """
    (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .withColumn("tie", F.xxhash64("text"))
     .repartitionByRange(F.asc_nulls_first("doc_id"), F.asc("tie")).sortWithinPartitions(F.asc_nulls_first("doc_id"), "tie")
     .mapInArrow(_encoder(tokenizer_path, end_id), _CHUNKS)
     .write.option("compression", "zstd").parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            get = {name: batch.column(name)[row] for name in batch.schema.names}
            words, starts, escapes = (np.frombuffer(get[c].as_buffer(), t) for c, t in (("words", "<u8"), ("starts", "<i8"), ("escapes", "<u8")))
            ids = unpack(Packed(get["size"].as_py(), words, starts, escapes)).astype("<u4")
            lengths = get["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([
                get["doc_ids"].values, pa.array(np.full(len(ends), get["shard"].as_py(), np.int32)),
                pa.array(ends - lengths + get["before"].as_py()), pa.array(lengths),
                pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
            ], ["doc_id", "shard", "at", "n_tokens", "ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each text's ``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids``.

    ``ids`` are bytes: little-endian unsigned 32-bit numbers.
    """
    files = spark.read.schema(_CHUNKS).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("size").alias("size"))
    starts = shards.select(F.col("shard").alias("_shard"), (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("_first"))
    # One short row per file, fewer than the tasks that Spark itself keeps track of.
    return (files.mapInArrow(_decode, "doc_id long, shard int, at long, n_tokens long, ids binary")
            .join(F.broadcast(starts), F.col("shard") == F.col("_shard"))
            .select("doc_id", (F.col("_first") + F.col("at")).alias("start"), "n_tokens", "ids"))
