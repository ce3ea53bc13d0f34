"""Judging web addresses by written rules, and by rules mined from labelled pages.

Written rules name a host and the start of a path.  For addresses they do not
cover, FP-growth finds combinations of address tokens that labelled pages to be
blocked have in common.  Combinations that are frequent and sure enough become
rules, found through an index from their rarest token.  Tokens that occur in exactly
the same pages, such as the parts of one long address, are mined as one.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for the label among a page's tokens; no token has this form.
_BLOCKED = "//blocked"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for addresses on ``host`` or below it whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """Distinct parts of host and path with at least one letter."""
    parts = F.split(F.concat_ws("/", host(url), F.lower(path(url))), r"[^\p{L}\p{N}-]+")
    return F.filter(F.array_distinct(parts), lambda t: t.rlike(r"\p{L}"))


def _merged(entries: DataFrame) -> DataFrame:
    """``first``, the least of the tokens that occur in exactly the same addresses, and these (``alike``), from rows of ``url`` and ``token``."""
    # The addresses' hashes are summed, so no list of addresses is held.
    where = entries.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("url").cast("decimal(38, 0)")).alias("sum"))
    return where.groupBy("n", "sum").agg(F.min("token").alias("first"), F.collect_list("token").alias("alike")).select("first", "alike")


def mine(labelled: DataFrame, min_confidence: float = 0.8, min_rows: int = 20) -> DataFrame:
    """Token combinations (``wanted``) that mark pages to block, from rows of ``url`` and ``blocked``.

    A combination must occur with the label in ``min_rows`` rows, however many
    there are in all, and ``min_confidence`` of the rows that have it must be
    blocked.  Of combinations that contain each other only the shortest is
    needed, but all are returned.  Each has its ``rarest`` token.

    ``alike`` has, for each wanted token, all that occur in exactly the same
    addresses; any of them will do.  ``starts`` are those of the rarest one.
    """
    known = labelled.where("url is not null and blocked is not null").select("url", "blocked")
    entries = known.select("url").distinct().select("url", F.explode(tokens(F.col("url"))).alias("token"))
    merged = _merged(entries)
    items = (entries.join(merged.select("first", F.explode("alike").alias("token")), "token")
             .groupBy(F.col("url").alias("_url")).agg(F.collect_set("first").alias("items")))
    none = F.array().cast("array<string>")
    label = F.when(F.col("blocked"), F.array(F.lit(_BLOCKED))).otherwise(none)
    baskets = known.join(items, F.col("url") == F.col("_url"), "left").select(F.concat(F.coalesce("items", none), label).alias("items"))
    # Half a row less, as FP-growth rounds the share of all rows up to a count.
    support = (min_rows - 0.5) / max(known.count(), 1)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support), minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where((F.col("consequent")[0] == _BLOCKED) & (F.col("support") >= support))
             .select("antecedent", "confidence", "support"))
    often = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("first"), "freq").join(merged, "first")
    least = F.min(F.struct("freq", "first", "alike"))
    return (rules.select("*", F.explode("antecedent").alias("first")).join(often, "first")
            .groupBy(F.col("antecedent").alias("wanted")).agg(F.max("confidence").alias("confidence"), F.max("support").alias("support"),
                                                            least["first"].alias("rarest"), least["alike"].alias("starts"), F.collect_list("alike").alias("alike")))


def judge(pages: DataFrame, written: list[UrlRule], mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest written rule that fits decides and is named in ``rule``.  Else
    an address with all tokens of a mined rule is blocked, any other allowed.
    """
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(written, key=lambda r: -len(r.host + r.path))]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    judged = (pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
              .withColumn("_by", F.coalesce(*fits, none)))
    entries = judged.where("_by is null").select(F.col("url").alias("_url")).distinct().withColumn("_tokens", tokens(F.col("_url")))
    bad = (entries.select("*", F.explode("_tokens").alias("_token")).join(mined.select("alike", F.explode("starts").alias("_start")), F.col("_token") == F.col("_start"))
           .where(F.forall("alike", lambda any_of: F.arrays_overlap(any_of, "_tokens"))).select("_url").distinct())
    return (judged.join(bad, F.col("url") == F.col("_url"), "left")
            .withColumn("rule", F.col("_by.rule"))
            .withColumn("verdict", F.coalesce("_by.verdict", F.when(F.col("_url").isNotNull(), "block").otherwise("allow")))
            .drop("_by", "_url"))
