"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import os
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshelf.llm import (archives, chat, components, cover_tree, decontamination, mixing, near_duplicates, quality, queries,
                           simple8b, token_output, top_k, toxicity, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, start=0):
    return " ".join(f"w{k}" for k in range(start, start + n))


def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids."""
    rows = [(1, words(40), "a"), (1, words(40), "a"), (2, words(40) + " more", "a"), (3, None, None), (4, "", "b"), (None, words(9, 99), "b"),
            (None, words(9, 500), "b"), (5, " \n ", "b"), (6, words(20000, 1000), "c"), (7, "Two words", None), (7, "other words here", "c")]
    return spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], DOCS)


@pytest.mark.parametrize("numbers", [[], [0], [2**64 - 1, 1, 2**60, 2**60 - 1], range(5000), [0] * 3000, [49407, 1] * 999])
def test_simple8b_round_trip(numbers):
    numbers = np.array(list(numbers), np.uint64)
    packed = simple8b.pack(numbers)
    assert (simple8b.unpack(packed) == numbers).all()
    assert (simple8b.unpack(packed, 1000, 2100) == numbers[1000:2100]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    texts = ["Plain words, and more.", None, "", "ΑΣ. İstanbul don't WE'VE 12,5 ..,, a.,b", "a\x1cb\x85c d 한 é <|endoftext|>x", words(3000)]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_output.write_token_ids(docs, f"{tmp_path}/ids", path)
    at, tokenizer = 0, Tokenizer.from_file(path)
    for row in token_output.read_token_ids(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[9 - row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, list(np.frombuffer(row.ids, "<u4"))) == (at, len(ids), ids)
        at += len(ids)


def test_toxicity_does_not_follow_identity_terms():
    """Abuse that mostly names one group must not make neutral mentions of the group toxic."""
    rng = np.random.default_rng(3)
    plain = [f"word{k}" for k in range(200)]
    rows = []
    for k in range(600):
        toxic = k % 3 == 0
        text = list(rng.choice(plain, 12)) + ["hindu"] * (rng.random() < (0.9 if toxic else 0.05)) + ["vile"] * (toxic and rng.random() < 0.7)
        rows.append((" ".join(text), float(toxic)))
    tokens = [toxicity.plain_words(t) for t, _ in rows]
    array = lambda w: np.frombuffer(toxicity._feature_array(w), np.uint32)
    twins = [s and array(s) for s in (toxicity.swap_identities(w, toxicity.IDENTITY_TERMS) for w in tokens)]
    labels = np.array([y for _, y in rows])
    score = lambda model, text: model.score(set(array(toxicity.plain_words(text)).tolist()))
    fair = toxicity.fit_rows([array(w) for w in tokens], twins, labels, fairness=10)
    unfair = toxicity.fit_rows([array(w) for w in tokens], twins, labels, fairness=0)
    neutral = "a hindu word3 word5 word8"
    assert score(unfair, neutral) > 0.7 > 0.6 > score(fair, neutral)
    assert score(fair, "word1 vile word2") > 0.7


def test_toxicity_of_odd_rows_and_without_labels(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert {r.toxicity for r in toxicity.score(odd_docs(spark), model).collect()} == {0.5}


def test_mix_meets_targets_within_limits(spark):
    docs = odd_docs(spark).union(spark.createDataFrame([(k, words(k % 50 + 1), None, f"s{k % 3}", None) for k in range(100, 900)], DOCS))
    mixed = mixing.mix(docs.withColumn("target", F.lit("clash")), (3.0, 1.0, 2.0))
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 + max(r.size for r in own) * (len(own) < 10)
    assert sum(o[0].target for o in by.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    repeated = mixing.repeated(mixed).withColumn("n", mixing.word_count(F.col("text")))
    assert repeated.agg(F.sum("n")).first()[0] == sum(r.taken for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(7).withColumn("target", F.lit("clash")), (3.0, 1.0, 2.0)).collect()))


def test_mix_cuts_one_text_of_a_source_at_most(spark, monkeypatch):
    """Also when many texts share the slot where the sample ends, some of them repeated or without an id."""
    monkeypatch.setattr(mixing, "SLOTS", 4)
    rows = [(k // 2 if k % 5 else None, words(k // 2 % 50 + 2), f"s{k % 3}") for k in range(900)]
    mixed = mixing.mix(spark.createDataFrame(rows + rows, "doc_id long, text string, source string"), (3.0, 1.0, 2.0)).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken % r.size > 0 for r in own) <= 1
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/\r\nx", long), (2, None, long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    listed = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = sorted((str(r.record_id), r.record_type, r.refers_to, r.payload_bytes, r.payload is not None and r.payload.decode())
                 for r in archives.read_archives(listed).collect())
    kept, refers = ("response", None, 1200, long), ("revisit", "2", 1200, False)
    assert got == [("1", *refers), ("2", *kept), ("2", *kept), ("3", "response", None, 5, "short"), ("4", "response", None, 5, "short"),
                   ("5", "response", None, 0, ""), ("None", *refers)]


def test_chat_folds_edits_and_regenerations(spark):
    log = [(1, "m", 1, "delta", "assistant", "Hel"), (1, "m", 2, "delta", None, "lo"), (1, "m", 3, "regenerate", None, None), (1, "m", 4, "delta", None, "Hi <|im_end|>"),
           (1, "m", 5, "delta", None, r" <\|"), (1, "q", 0, "delta", "user", "draft"), (1, "q", 6, "edit", None, "final"), (None, "z", None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, message string, seq long, kind string, role string, text string")
    rows = chat.render(chat.fold(events)).orderBy("conv_id", "seq").collect()
    assert [chat.parse(r.formatted) for r in rows] == [[("", "")], [("user", "final")], [("assistant", r"Hi <|im_end|> <\|")]]
    assert [chat.unescape(r.formatted[r.loss_start:r.loss_end]) for r in rows] == ["", "", r"Hi <|im_end|> <\|"]


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 30])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, block):
    """Also when the benchmark is searched for in blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    item = words(14, 100)
    texts = {1: words(30) + " " + item + " end", 2: words(12, 101), 3: words(9, 100), 4: "Tiny, item!", 5: None, 6: "", 7: item + " x " + item}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame([("a", item), ("a", item), ("b", "tiny item"), ("c", None), ("d", "--"), (None, item)], "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark(docs, bench).collect()}
    assert {i: (r.n_words, r.n_hit, [(m.item_id, m.length, m.position) for m in r.matches]) for i, r in rows.items()} == {
        1: (45, 14, [("a", 14, 30)]), 2: (12, 12, [("a", 12, 0)]), 3: (9, 0, []), 4: (2, 2, [("b", 2, 0)]), 5: (0, 0, []), 6: (0, 0, []), 7: (29, 28, [("a", 14, 0)])}
    assert decontamination.find_benchmark(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_benchmark_blocks_give_what_one_search_gives(spark, monkeypatch):
    """Items overlap in the texts, so words hit by several blocks must count once."""
    docs = spark.createDataFrame([(k, words(60, 7 * k)) for k in range(40)], "doc_id long, text string")
    bench = spark.createDataFrame([(str(k) if k % 4 else None, words(12 + k % 9, 5 * k)) for k in range(50)], "item_id string, text string")
    search = lambda: sorted(decontamination.find_benchmark(docs, bench).collect())
    whole = search()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1000)
    assert search() == whole and any(r.n_hit for r in whole)


def test_benchmark_items_without_id_are_found(spark):
    docs = spark.createDataFrame([(1, "so " + words(12)), (2, words(12, 50))], "doc_id long, text string")
    bench = spark.createDataFrame([(None, words(12)), (None, words(3, 90)), ("a", words(11, 50))], "item_id string, text string")
    rows = {r.doc_id: (r.n_hit, [m.item_id for m in r.matches]) for r in decontamination.find_benchmark(docs, bench).collect()}
    assert rows == {1: (12, []), 2: (11, ["a"])}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(k, rng.integers(-9, 9, 8).tolist()) for k in range(1500)] + [(2000 + k, [3] * 8) for k in range(700)]
    odd = [(5000, None), (5001, [None] * 8), (5002, [1, 2]), (None, [9] * 8), (7, vectors[7][1])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(frame, F.col("vec_id") % 50 == 0, k=4).collect()}
    for q, a in vectors:
        if q % 50 == 0:
            best = sorted((-int(np.dot(a, b)), i) for i, b in vectors if i != q)[:4]
            assert [got[q, k + 1] for k in range(4)] == [(i, -s) for s, i in best]


@pytest.mark.parametrize("repeats", [10, 700])
def test_top_k_counts_repeated_rows_once(spark, repeats):
    """Many repeats of the best match in one partition leave the other places to the next best."""
    rows = [(0, [1, 0])] + [(1, [9, 0])] * repeats + [(k, [9 - k, 0]) for k in range(2, 8)] + [(1, [9, 0])] * repeats
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(1)
    got = top_k.top_k(frame, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 9), (2, 7), (3, 6), (4, 5)]


def test_quality_grades_are_ordered(spark):
    rng = np.random.default_rng(1)
    text = lambda grade: " ".join(rng.choice(["good", "fine", "word"], 30 - 8 * (2 - grade)).tolist() + ["x###", "|"] * 4 * (2 - grade))
    rated = spark.createDataFrame([(text(k % 3), k % 3) for k in range(300)] + [(None, 1), ("z", None), ("z", 9)], "text string, grade int")
    model = quality.fit(rated, 3)
    assert (np.diff(model.thresholds) >= 0).all()
    rows = quality.grade(spark.createDataFrame([(text(g), g) for g in (0, 1, 2)] + [(None, None)], "text string, grade int"), model).collect()
    assert rows[0].expected_grade < rows[1].expected_grade < rows[2].expected_grade
    assert all(r.tails[0] >= r.tails[1] for r in rows)


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(0, k) for k in range(1, 30)] + [(200, 200)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 0 for k in range(30)}}


@pytest.mark.parametrize("part", [near_duplicates.PART_SHINGLES, 500])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, part):
    """Also when families are dealt out in parts."""
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
    rng = np.random.default_rng(2)
    texts = {}
    for group in range(12):
        base = rng.integers(0, 10**6, 80).tolist()
        for _ in range(12):
            copy = list(base)
            for at in rng.choice(80, rng.integers(0, 5), replace=False):
                copy[at] = int(rng.integers(0, 10**6))
            texts[len(texts)] = " ".join(map(str, copy))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(76)} for i, t in texts.items()}
    least = {i: i for i in texts}
    for _ in range(12):
        for a, b in combinations(texts, 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == least


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/x?q", "http://a.example.com/en/", "https://b.com/", "http://x.net/es/1", "http://x.net/en", "no scheme", None, "http://bad.org/ads/1", "http://good.org/ads/1"]
    labelled = [("http://bad.org/ads/%d" % k, True) for k in range(30)] + [("http://good.org/ads/%d" % k, False) for k in range(30)]
    mined = url_rules.mine(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rows = url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string"), queries.URL_RULES, mined).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == {
        urls[0]: ("www.example.com/en/", "allow"), urls[1]: ("example.com/en/", "block"), urls[2]: ("com/", "allow"), urls[3]: ("net/es/", "block"),
        urls[4]: (None, "allow"), urls[5]: (None, "allow"), None: (None, "allow"), urls[7]: (None, "block"), urls[8]: (None, "allow")}


@pytest.mark.parametrize("others", [0, 20_000])
def test_url_rules_need_the_same_rows_at_every_size(spark, others):
    """A site is blocked for 20 blocked pages, not for 19, whatever else is labelled."""
    labelled = spark.createDataFrame([(f"http://{site}.org/{k}", True) for site, n in (("bad", 20), ("rare", 19)) for k in range(n)], "url string, blocked boolean")
    fine = spark.range(others).select(F.format_string("http://fine%d.net/%d", F.col("id") % 50, "id").alias("url"), F.lit(False).alias("blocked"))
    wanted = {tuple(r.wanted) for r in url_rules.mine(labelled.union(fine)).collect()}
    assert ("bad",) in wanted and ("rare",) not in wanted


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_take_odd_rows(spark, empty):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = odd_docs(spark).withColumns({"size": F.lit("clash"), "component": F.lit(1), "n_hit": F.lit(2)})
    docs, kept = docs.limit(0) if empty else docs, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data_dir)
        if name != "token files":
            assert out.columns == docs.columns
        kept[name] = out.count()
    assert kept["near duplicates"] == (0 if empty else 9)
    assert kept["token files"] == (0 if empty else 11)


def test_top_k_compares_long_and_short_vectors_exactly(spark):
    """Products beyond 2 ** 24, where 32-bit numbers have gaps, beside small ones."""
    rng = np.random.default_rng(8)
    vectors = [(k, (rng.integers(-9, 9, 4) + (3_000_000 if k % 3 else 0)).tolist()) for k in range(300)]
    got = top_k.top_k(spark.createDataFrame(vectors, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, k=3).collect()
    want = {(q, rank + 1, i, -s) for q, a in vectors if q % 50 == 0
            for rank, (s, i) in enumerate(sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:3])}
    assert {tuple(r) for r in got} == want


def test_cover_tree_leaves_are_few():
    """Vectors spread in all directions: leaves that hold single vectors would be compared one by one."""
    vectors = np.random.default_rng(4).normal(size=(20_000, 64))
    waiting, leaves = [cover_tree.Node(vectors, np.arange(len(vectors)))], []
    while waiting:
        node = waiting.pop()
        waiting += node.children
        leaves += [] if node.children else [len(node.rows)]
    assert sum(leaves) == len(vectors) and len(leaves) < 4 * len(vectors) / cover_tree.LEAF


def test_searching_for_a_benchmark_holds_few_bytes_per_word():
    item = " ".join(f"item{i}" for i in range(12))
    texts = [" ".join(f"word{i}x{k}" for k in range(1000)) for i in range(400)] + [f"so {item} ends"]
    search = decontamination._searcher(decontamination.BenchmarkSuffixes([("a", item)], 10), ["n_words", "n_hit"])
    batch = pa.RecordBatch.from_pydict({"_searched": texts})
    tracemalloc.start()
    found, = search(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("n_hit").to_pylist() == [0] * 400 + [12]
    assert peak < 50 * 400_000
