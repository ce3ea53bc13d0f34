"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Texts of ``docs`` with their labels: all, or about ``max_rows`` if there are more labels.

    Labels are chosen by a hash of ``key`` before their texts are looked up, so
    the same rows are taken each time and no text is moved to find them.
    Repeated labels count once.
    """
    labels = labels.where(F.col(key).isNotNull()).dropDuplicates()
    share = max_rows / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(key, "text").join(F.broadcast(labels), key)
