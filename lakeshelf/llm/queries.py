"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.

Each job is a function of (spark, data_dir), reads whole tables and returns one
row per input row (or per query and rank), with digests where an operator's own
output would be long.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import (archives, chat, decontamination, hard_negatives, merkle, mixing, near_duplicates, packing, quality, sampling,
                           token_output, top_k, toxicity, url_rules)
from lakeshelf.session import new_work_dir, read_input

#: An embedding in steps of 1/256; components that are not finite become null.
_WHOLE_STEPS = "transform(embedding, x -> if(isnan(x) or abs(x) = double('infinity'), null, floor(256 * double(x))))"
#: Share of the mix that each source gets, in turn over the sources' names.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a row is kept from training: one in three, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's place, length and checksum in the token files written for the corpus."""
    path = new_work_dir(spark, "token-ids")
    token_output.write_token_ids(read_input(spark, data_dir, "documents"), path, tokenizer_path())
    return token_output.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model of the ``toxic`` labels of documents that are not held out."""
    labels = read_input(spark, data_dir, "labels").where(~held_out()).where("toxic is not null").select("doc_id", "toxic")
    return toxicity.fit(sampling.labelled_texts(read_input(spark, data_dir, "documents"), labels, toxicity.MAX_TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it is held out from training and judged toxic."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return (toxicity.score(docs, toxicity_model(spark, data_dir), into="score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats word for word, and how many of its words that takes."""
    found = decontamination.find_benchmark(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("matches").cast("long").alias("n_items"),
                        F.sha2(F.array_join("matches.item_id", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, named by its least id, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest rendered messages that come sorted by conversation, holding one message at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, count, turns, learned = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()

    def row() -> pa.RecordBatch:
        values = [now[0], count[0], turns.hexdigest(), count[1], learned.hexdigest(), count[2]]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names)

    for batch in batches:
        for message in batch.to_pylist():
            if now != (message["conv_id"],):
                if now:
                    yield row()
                now, count, turns, learned = (message["conv_id"],), [0, 0, 0], hashlib.sha256(), hashlib.sha256()
            formatted = message["formatted"]
            for role, text in chat.parse(formatted):
                count[0] += 1
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            loss = chat.unescape(formatted[message["loss_start"]:message["loss_end"]])
            learned.update(loss.encode("utf-8", "surrogatepass"))
            count[1] += len(loss)
            count[2] += len(formatted)
    if now:
        yield row()


def chat_digests(events: DataFrame) -> DataFrame:
    """Fold and render a log of chat events, then digest each conversation's training text as written.

    A digest needs a conversation's messages one after another, so they pass
    through one task; it holds one at a time.
    """
    path = new_work_dir(events.sparkSession, "chats")
    chat.render(chat.fold(events)).select("conv_id", "seq", "message", "formatted", "loss_start", "loss_end").write.parquet(path)
    return (events.sparkSession.read.parquet(path).repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message")
            .mapInArrow(_digest_chats, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is found in the web archives written for the pages table."""
    listed = archives.write_archives(read_input(spark, data_dir, "pages"), new_work_dir(spark, "archives"))
    records = archives.read_archives(listed)
    stored = F.col("payload").isNotNull()
    return records.select(F.col("record_id").cast("long").alias("page_id"),
                          F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
                          F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256."""
    vectors = read_input(spark, data_dir, "embeddings").select("vec_id", F.expr(_WHOLE_STEPS).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


#: Rules for hosts whose pages are known; the longest that fits an address decides.
URL_RULES = [
    url_rules.UrlRule("allow", "com"),
    url_rules.UrlRule("block", "example.com", "/en/"),
    url_rules.UrlRule("allow", "www.example.com", "/en/"),
    url_rules.UrlRule("block", "net", "/es/"),
    url_rules.UrlRule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page by its address.

    Rules beyond the written ones are mined from labels: a page is to be blocked
    if the document taken from it, which has its id, is toxic or of poor quality.
    """
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    labels = read_input(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    mined = url_rules.mine(pages.join(labels, F.col("page_id") == F.col("doc_id")))
    return url_rules.judge(pages, URL_RULES, mined).select("page_id", "host", "path", "rule", "verdict")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of being usable, and whether to keep it.

    Labels rate documents as poor (0), usable but toxic (1) or good (2).
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    rated = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    labels = read_input(spark, data_dir, "labels").where("quality is not null").where(~held_out()).select("doc_id", rated.alias("grade"))
    model = quality.fit(sampling.labelled_texts(docs, labels, quality.MAX_TRAINING_ROWS), levels=3)
    usable = F.col("tails")[0]
    return quality.grade(docs, model).select("doc_id", "expected_grade", usable.alias("usable"), (usable >= 0.5).alias("kept"))


def audited_documents(docs: DataFrame) -> DataFrame:
    """Every document's digest and proof in the corpus manifest, and whether the text found in a copy still fits it.

    ``docs`` has the columns of ``documents`` and ``found_text``, the copy's text.
    """
    digest = lambda text: merkle.row_digest("doc_id", "source", "lang", "n_chars", text)
    proofs = merkle.manifest(docs.select("doc_id", "source", digest("text").alias("leaf"), digest("found_text").alias("found")),
                             group="source", key="doc_id", digest="leaf", keep=["doc_id", "found"])
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), merkle.fold("found").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in training sequences of 1,024 tokens."""
    path = new_work_dir(spark, "pieces")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packing.token_pieces(read_input(spark, data_dir, "documents"), vocabulary).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    return packing.pack(pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in steps of 1/256."""
    vectors = embeddings.select("vec_id", "label", F.expr(_WHOLE_STEPS).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
