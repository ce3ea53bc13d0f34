"""Finding benchmark texts in a corpus with suffix arrays over the training texts.

The corpus is indexed shard by shard: the word positions of a shard, sorted by
the words that follow, are its suffix array.  Every suffix of every benchmark
item is looked up in it by binary search, which gives all places where the item
occurs word for word, and from neighbouring places the longest match.  Suffixes
whose opening words open no benchmark suffix cannot match and are left out when
the array is sorted, so an array is small however long its shard is.

Shards never leave the task that reads them: no text is shuffled.  A benchmark of
more than ``BLOCK_CHARS`` is searched for block by block; between blocks, the texts
are written with what was found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.words import plain_words
from lakeshelf.session import new_work_dir

#: Words that must agree in a row.
WINDOW = 10
#: Characters of benchmark texts that are searched for at a time, about; the session and every task hold so many.
BLOCK_CHARS = 4_000_000
#: Words after which a shard ends; it ends with a whole text.
SHARD_WORDS = 2_000_000

_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("length", pa.int64()), ("position", pa.int64())]))
_FOUND = {"n_words": "long", "n_hit": "long", "matches": "array<struct<item_id: string, length: long, position: long>>"}


class BenchmarkSuffixes:
    """All suffixes of the items that start a window, as numbers of words; items without an id have number -1."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        words = [(item, plain_words(text)) for item, text in items]
        words = [(item, w) for item, w in words if w]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in words for w in ws), 1)}
        self.names = sorted({item for item, _ in words if item is not None})
        place = {None: -1} | {item: i for i, item in enumerate(self.names)}
        suffixes = [(place[item], k, np.array([self.number[w] for w in ws[k:k + window]]))
                    for item, ws in words for k in range(max(1, len(ws) - window + 1))]
        self.item = np.array([s[0] for s in suffixes], np.int64)
        self.at = np.array([s[1] for s in suffixes], np.int64)
        self.length = np.array([len(s[2]) for s in suffixes], np.int64)
        padded = np.zeros((len(suffixes), window), np.int64)
        for row, (_, _, s) in zip(padded, suffixes):
            row[:len(s)] = s
        beyond = np.where(np.arange(window) < self.length[:, None], padded, (1 << 32) - 1)
        self.low, self.high = _keys(padded), _keys(beyond)
        self.lead = min(3, self.length.min(initial=3))
        self.openings = np.unique(self._opening([padded[:, k] for k in range(self.lead)]))

    def _opening(self, columns: list[np.ndarray]) -> np.ndarray:
        """One number for the first words of a suffix."""
        total = columns[0].astype(np.uint64)
        for column in columns[1:]:
            total = total * np.uint64(len(self.number) + 1) + column.astype(np.uint64)
        return total

    def suffix_array(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys and positions of the suffixes of ``ids`` that can match; ids end with ``window`` zeros."""
        stop = len(ids) - self.window
        leading = [ids[k:stop + k] for k in range(self.lead)]
        at = np.flatnonzero(np.logical_and.reduce([c > 0 for c in leading]))
        opening = self._opening([c[at] for c in leading])
        near = np.minimum(np.searchsorted(self.openings, opening), max(len(self.openings) - 1, 0))
        at = at[self.openings[near] == opening] if len(self.openings) else at[:0]
        keys = _keys(ids[at[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        return keys[order], at[order]

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``ids`` and the numbers of the benchmark suffixes whose window stands there."""
        keys, at = self.suffix_array(ids)
        first = np.searchsorted(keys, self.low, side="left")
        count = np.searchsorted(keys, self.high, side="right") - first
        suffix = np.repeat(np.arange(len(count)), count)
        return at[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)], suffix


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    rows = np.ascontiguousarray(rows, ">u4")
    return rows.view(f"S{rows.shape[1] * 4}").reshape(-1)


def _longest(doc: np.ndarray, item: np.ndarray, place: np.ndarray, at: np.ndarray, length: np.ndarray) -> pd.DataFrame:
    """For each text and item the longest match and the word where it starts.

    Windows that follow each other in both the text and the item are one match.
    """
    keys = ["doc", "item", "shift"]
    rows = pd.DataFrame({"doc": doc, "item": item, "shift": place - at, "place": place, "length": length})
    rows = rows.drop_duplicates([*keys, "place"]).sort_values([*keys, "place"])
    run = (rows[keys].diff().ne(0).any(axis=1) | rows["place"].diff().ne(1)).cumsum()
    runs = rows.groupby(run).agg(doc=("doc", "first"), item=("item", "first"), place=("place", "first"),
                                 length=("length", "first"), more=("place", "size"))
    runs["length"] += runs["more"] - 1
    order = ["doc", "item", "length", "place"]
    return runs.sort_values(order, ascending=[True, True, False, True]).drop_duplicates(["doc", "item"])


def _search(suffixes: BenchmarkSuffixes, words: list[np.ndarray], before: pa.RecordBatch) -> dict[str, pa.Array]:
    """Number of words, words hit, their places and matches of each text of one shard, with those found ``before``."""
    gap = suffixes.window
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes + gap) - sizes - gap
    ids = np.zeros(int((sizes + gap).sum()) + gap, np.uint32)
    for start, size, text in zip(starts, sizes, words):
        ids[start:start + size] = text
    place, suffix = suffixes.occurrences(ids)
    length = suffixes.length[suffix]
    change = np.zeros(len(ids) + 1, np.int32)
    for edge, sign in ((place, 1), (place + length, -1)):
        edge, count = np.unique(edge, return_counts=True)
        change[edge] += sign * count.astype(np.int32)
    hit = np.cumsum(change, dtype=np.int32) > 0
    matches: list[list[dict]] = [[] for _ in words]
    if "_hits" in before.schema.names:
        matches = before.column("matches").to_pylist()
        for start, places in zip(starts, before.column("_hits")):
            hit[start + np.array(places.as_py(), np.int64)] = True
    hits = np.concatenate([np.zeros(1, np.int32), np.cumsum(hit, dtype=np.int32)])
    places = np.flatnonzero(hit)
    text = np.searchsorted(starts, places, side="right") - 1
    ends = np.searchsorted(text, np.arange(len(words) + 1))
    places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places - starts[text], pa.int64()))
    named = suffixes.item[suffix] >= 0
    place, suffix, length = place[named], suffix[named], length[named]
    if len(place):
        doc = np.searchsorted(starts, place, side="right") - 1
        for row in _longest(doc, suffixes.item[suffix], place - starts[doc], suffixes.at[suffix], length).itertuples():
            matches[row.doc].append({"item_id": suffixes.names[row.item], "length": row.length, "position": row.place})
    for own in matches:
        own.sort(key=lambda match: match["item_id"])
    return {"n_words": pa.array(sizes), "n_hit": pa.array(hits[starts + sizes] - hits[starts], pa.int64()), "_hits": places, "matches": pa.array(matches, _MATCHES)}


def _searcher(suffixes: BenchmarkSuffixes, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, words, total = 0, [], 0
            for i, value in enumerate(batch.column("_searched"), 1):
                # Kept as numbers: the words themselves take ten times the memory.
                text = plain_words(value.as_py())
                words.append(np.fromiter(map(suffixes.number.get, text, repeat(0)), np.uint32, len(text)))
                total += len(words[-1])
                if i == batch.num_rows or total >= SHARD_WORDS:
                    part = batch.slice(start, i - start)
                    columns = dict(zip(part.schema.names, part.columns)) | _search(suffixes, words, part)
                    yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)
                    start, words, total = i, [], 0
    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   text: str = "text", item: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches`` to each text.

    ``n_hit`` counts words inside any run of ``window`` words that also stands in
    a benchmark item (an item of fewer words counts as one run).  ``matches``
    has for each such item its id as a string, the length in words of the
    longest match and the word where it starts, sorted by id.  Texts without
    words match nothing, nor do items without words; items without an id count
    in ``n_hit`` only.  ``keep`` names the columns to return beside these, all by
    default.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), "text").where("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    # All texts of an id are in one block, so that its longest match is found there.
    block_of = F.pmod(F.xxhash64(F.coalesce("item", "text")), F.lit(blocks))
    kept = [c for c in keep or docs.columns if c not in _FOUND]
    rows = docs.select(*kept, F.col(text).alias("_searched"))
    schema = lambda found: rows.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in found.items())).schema
    for block in range(blocks):
        suffixes = BenchmarkSuffixes([tuple(row) for row in items.where(block_of == block).collect()], window)
        if block < blocks - 1:
            so_far = schema({"_searched": "string", "_hits": "array<long>", "matches": _FOUND["matches"]})
            path = new_work_dir(docs.sparkSession, "benchmark-hits")
            rows.mapInArrow(_searcher(suffixes, so_far.names), so_far).write.parquet(path)
            rows = docs.sparkSession.read.schema(so_far).parquet(path)
    return rows.mapInArrow(_searcher(suffixes, [*kept, *_FOUND]), schema(_FOUND))
