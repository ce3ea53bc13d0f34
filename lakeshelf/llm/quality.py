"""Text quality on an ordered scale of grades, learned from ratings.

A cumulative-link model (proportional odds): hashed features of a text share one
set of weights, whose sum is the text's place on a line, and ordered thresholds
cut that line into grades.  It gives the chance of each grade or better, and with
it the expected grade; either can select texts for training.

Features are how large a share of a text's words have a certain shape (letters,
digits and repeated marks are each taken as one), are a certain word, or repeat
the word before them, and how many of its lines repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weights that features are hashed to.
BUCKETS = 1 << 16
#: About how many rated rows a model is fitted on at most.
MAX_TRAINING_ROWS = 5_000
#: Least distance of neighbouring thresholds.
GAP = 0.01

_SHAPES = bytes(b if b < 0x80 and not chr(b).isalnum() else ord("0") if chr(b).isdigit() and b < 0x80 else ord("a") for b in range(256))
_RUN = re.compile(rb"([^\s])\1+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their values; none for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.lower().split()
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    lines = data.splitlines()
    counts = Counter(_RUN.sub(rb"\1", data.translate(_SHAPES)).split())
    found = {crc32(b"shape " + shape): n / len(words) for shape, n in counts.items()}
    found |= {crc32(word): n / len(words) for word, n in Counter(words).items()}
    found[crc32(b"same word again")] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    found[crc32(b"same line again")] = 1 - len(set(lines)) / len(lines)
    found[crc32(b"distinct words")] = len(set(words)) / len(words)
    return np.fromiter(found, np.int64).astype(np.int32) % BUCKETS, np.sqrt(np.fromiter(found.values(), np.float32))


@dataclass
class GradeModel:
    """``weights`` by feature and rising ``thresholds``, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """Chance of grade 1 or better, 2 or better, and so on."""
        index, value = features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - float(self.weights[index] @ value), -30, 30)))


def _apart(thresholds: np.ndarray) -> np.ndarray:
    """The thresholds, raised where they are less than ``GAP`` above the one before."""
    steps = GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - steps) + steps


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, ridge: float = 1e-4, steps: int = 150) -> GradeModel:
    """Fit weights and thresholds to hashed rows with Adam steps on the whole sample.

    The loss is the mean negative logarithm of each text's chance of its own grade,
    the difference of two neighbouring tails.  Thresholds stay ``GAP`` apart, so a
    grade that no text has keeps a small chance.
    """
    index = np.concatenate([*(r[0] for r in rows), np.zeros(0, np.int32)])
    value = np.concatenate([*(r[1] for r in rows), np.zeros(0, np.float32)])
    row, each = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows]), np.arange(len(rows))
    share = ((grades[:, None] > np.arange(levels - 1)).sum(axis=0) + 1) / (len(rows) + 2)
    state = np.concatenate([np.zeros(BUCKETS), _apart(np.log(1 / share - 1))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1 if len(rows) else 1):
        place = np.bincount(row, state[index] * value, len(rows))
        tails = 1 / (1 + np.exp(np.clip(state[BUCKETS:] - place[:, None], -30, 30)))
        edges = np.column_stack([np.ones(len(rows)), tails, np.zeros(len(rows))])
        upper, lower = edges[each, grades], edges[each, grades + 1]
        chance = np.maximum(upper - lower, 1e-12) * len(rows)
        cut = (np.bincount(grades, upper * (1 - upper) / chance, levels)[1:] - np.bincount(grades, lower * (1 - lower) / chance, levels)[:-1])
        pull = (upper + lower - 1) / len(rows)
        slope = np.concatenate([np.bincount(index, pull[row] * value, BUCKETS) + ridge * state[:BUCKETS], cut])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        state = state - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        state[BUCKETS:] = _apart(state[BUCKETS:])
    return GradeModel(state[:BUCKETS], state[BUCKETS:])


def fit(rated: DataFrame, levels: int) -> GradeModel:
    """Fit a model to rows of ``text`` and ``grade`` (0 to ``levels`` - 1; other rows are left out).

    The driver holds the features of all rows, so pass a bounded sample, as
    :func:`lakeshelf.llm.sampling.labelled_texts` gives it.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "at": [a.tobytes() for a, _ in found], "value": [v.tobytes() for _, v in found]})

    rows = (rated.select("text", F.col("grade").cast("int").alias("grade")).where(F.col("grade").between(0, levels - 1))
            .mapInPandas(extract, "grade int, at binary, value binary").toPandas())
    hashed = [(np.frombuffer(a, np.int32), np.frombuffer(v, np.float32)) for a, v in zip(rows["at"], rows["value"])]
    return fit_rows(hashed, rows["grade"].to_numpy(), levels)


def grade(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Add ``tails``, the chances of each grade above 0 or better, and their sum ``expected_grade``.

    Null texts are graded as empty ones, which get what the thresholds alone say.
    """
    @F.pandas_udf("array<double>")
    def tails(texts: pd.Series) -> pd.Series:
        return pd.Series([model.tails(t) for t in texts], dtype=object)

    return (docs.withColumn("tails", tails(F.col(text)))
            .withColumn("expected_grade", F.aggregate("tails", F.lit(0.0), lambda total, p: total + p)))
