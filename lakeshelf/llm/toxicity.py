"""Toxicity scores that do not hang on which group a text mentions.

A logistic model over words and word openings is fitted to labelled texts.  For
every labelled text that names a group (a nationality, religion, gender, ...) a
counterfactual twin is made with the name swapped for another of its kind, and
the difference between both scores is penalised.  Texts that name no group get
either of two names inserted instead, so names also count alike where the labelled
texts lack them: they share their openings with other words.  Words of identity
that merely co-occur with abuse thus carry no weight, and neutral mentions are left
alone.

The model is fitted on the driver from a bounded sample of labelled rows; the
scoring runs over every row, in Python workers that hold only the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.words import plain_words

#: Names of groups that can stand for each other in a sentence, by kind.
IDENTITY_TERMS: dict[str, tuple[str, ...]] = {
    "religion": ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    "religions": ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    "origin": ("african", "american", "arab", "asian", "chinese", "european", "indian", "mexican", "russian"),
    "colour": ("black", "white", "brown"),
    "gender": ("women", "men"),
    "orientation": ("gay", "lesbian", "bisexual", "straight", "transgender"),
    "género": ("mujeres", "hombres"),
    "genre": ("femmes", "hommes"),
    "geschlecht": ("frauen", "männer"),
}

#: About how many labelled rows a model is fitted on at most.
MAX_TRAINING_ROWS = 5_000
#: Lengths in bytes of the word openings that count as features beside whole words.
OPENINGS = (3, 4, 5, 6, 7, 8)
#: Words whose features a worker remembers.
_REMEMBERED = 500_000


def _hashes(word: bytes) -> tuple[int, ...]:
    """Feature hashes of a word: itself, and the openings that it is longer than."""
    return (crc32(word + b"."), *(crc32(word[:n]) for n in OPENINGS if len(word) >= n))


def swap_identities(words: list[bytes], groups: dict[str, tuple[str, ...]]) -> list[bytes] | None:
    """The words with each group name replaced by the next of its kind; None if there is none."""
    other = {a.encode(): b.encode() for terms in groups.values() for a, b in zip(terms, (*terms[1:], terms[0]))}
    return [other.get(w, w) for w in words] if other.keys() & set(words) else None


def name_groups(words: list[bytes], groups: dict[str, tuple[str, ...]]) -> tuple[list[bytes], list[bytes]]:
    """The words with group names, and the same with each name swapped for the next of its kind.

    Words without a name get one, chosen by a hash of the words.
    """
    if not (swapped := swap_identities(words, groups)) and any(groups.values()):
        names = [name.encode() for terms in groups.values() for name in terms]
        words = [*words, names[crc32(b" ".join(words)) % len(names)]]
        swapped = swap_identities(words, groups)
    return words, swapped or words


def _features(words: list[bytes]) -> set[int]:
    return {h for w in set(words) for h in _hashes(w)}


def _feature_array(words: list[bytes], without: list[bytes] = ()) -> bytes:
    """Features of the words that those of ``without`` lack."""
    return np.array(sorted(_features(words) - _features(without)), np.uint32).tobytes()


def _training_features(groups: dict[str, tuple[str, ...]]) -> Callable:
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [plain_words(t) for t in batch["text"]]
            pairs = [name_groups(w, groups) for w in words]
            # Of a pair, only what differs counts.
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [_feature_array(w) for w in words],
                                "named": [_feature_array(a, without=b) for a, b in pairs], "swapped": [_feature_array(b, without=a) for a, b in pairs]})
    return extract


@dataclass
class ToxicityModel:
    """Weights by feature hash, and the score of a text without any."""

    weights: dict[int, float]
    bias: float

    def score(self, hashes: set[int]) -> float:
        margin = self.bias + sum(self.weights[h] for h in hashes if h in self.weights)
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class _Rows:
    """Sparse rows of 0/1 features, numbered by their place in ``vocabulary``."""

    def __init__(self, rows: list[np.ndarray], vocabulary: np.ndarray):
        flat = np.concatenate([*rows, np.zeros(0, np.uint32)])
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        at = np.searchsorted(vocabulary, flat)
        known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == flat if len(vocabulary) else np.zeros(len(flat), bool)
        self.row, self.column, self.shape = row[known], at[known], (len(rows), len(vocabulary))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def _telling_features(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features whose share among toxic rows differs from chance by more than the largest of so many chance differences."""
    flat = np.concatenate([*rows, np.zeros(0, np.uint32)])
    features, number = np.unique(flat, return_inverse=True)
    label = np.repeat(toxic, [len(r) for r in rows])
    count, hits = np.bincount(number), np.bincount(number, label)
    rate = toxic.mean()
    z = (hits - count * rate) / np.sqrt(count * rate * (1 - rate) + 1e-9)
    return features[(np.abs(z) >= np.sqrt(2 * np.log(len(features) + 1))) & (count >= 3)]


def fit_rows(features: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray,
             fairness: float = 1.0, ridge: float = 0.002, steps: int = 1000, named: list[np.ndarray] | None = None) -> ToxicityModel:
    """Fit weights to hashed rows by accelerated gradient descent.

    ``swapped`` are the counterfactual twins of ``named``, or of ``features`` if
    these name the groups themselves.  ``fairness`` weighs the mean squared score change (in log-odds) between a
    text and its counterfactual twin; ``ridge`` the squared weights.  Without
    rows of both labels every text gets the share of toxic rows, or 0.5.
    """
    n = len(toxic)
    if n == 0 or toxic.min() == toxic.max():
        rate = (toxic.sum() + 1) / (n + 2)
        return ToxicityModel({}, float(np.log(rate / (1 - rate))))
    vocabulary = _telling_features(features, toxic)
    x = _Rows(features, vocabulary)
    twins = [i for i, s in enumerate(swapped) if s is not None]
    pairs = [((named or features)[i], swapped[i]) for i in twins]
    # What both have in common changes nothing between them.
    before, after = (_Rows([np.setdiff1d(p[side], p[1 - side]) for p in pairs], vocabulary) for side in (0, 1))
    weigh = np.where(toxic == 1, 1 / toxic.sum(), 1 / (n - toxic.sum())) ** 0.5  # the rarer label counts more
    weigh /= weigh.sum()
    largest = max(np.bincount(x.row, minlength=n).max(), 1)
    rate = 1 / (0.25 * largest + 2 * fairness * 2 * largest * bool(twins) + ridge)
    w, b = np.zeros(len(vocabulary)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    ahead, ahead_b, momentum = w, b, 1.0
    for _ in range(steps):
        residual = weigh * (1 / (1 + np.exp(-np.clip(x.times(ahead) + ahead_b, -30, 30))) - toxic)
        slope = x.transposed_times(residual) + ridge / n ** 0.5 * ahead
        if twins:
            change = (after.times(ahead) - before.times(ahead)) * (2 * fairness / len(twins))
            slope += after.transposed_times(change) - before.transposed_times(change)
        new, new_b = ahead - rate * slope, ahead_b - rate * residual.sum()
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        ahead_b = new_b + (momentum - 1) / following * (new_b - b)
        w, b, momentum = new, new_b, following
    return ToxicityModel(dict(zip(vocabulary.tolist(), w.tolist())), b)


def fit(labelled: DataFrame, identity_terms: dict[str, tuple[str, ...]] | None = None, fairness: float = 1.0) -> ToxicityModel:
    """Fit a model to rows of ``text`` and ``toxic`` (0 or 1; rows with another value are left out).

    The driver holds the features of all rows, so pass a bounded sample, as
    :func:`lakeshelf.llm.sampling.labelled_texts` gives it.
    """
    rows = (labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
            .mapInPandas(_training_features(identity_terms or IDENTITY_TERMS), "toxic int, features binary, named binary, swapped binary")
            .toPandas())
    features, named, swapped = ([np.frombuffer(v, np.uint32) for v in rows[c]] for c in ("features", "named", "swapped"))
    return fit_rows(features, swapped, rows["toxic"].to_numpy(float), fairness, named=named)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a column with each text's toxicity from 0 to 1, or replace it; null texts score as empty ones."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        class Known(dict):
            def __missing__(self, word: bytes) -> tuple[int, ...]:
                if len(self) >= _REMEMBERED:
                    self.clear()
                found = self[word] = tuple(h for h in _hashes(word) if h in model.weights)
                return found

        known = Known()
        for batch in texts:
            yield pd.Series([
                model.score({h for hashes in map(known.__getitem__, set(plain_words(t))) for h in hashes})
                for t in batch], dtype="float64")

    return docs.withColumn(into, scores(F.col(text)))
