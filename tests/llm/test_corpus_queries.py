"""Each corpus job against plain Python over whole tables. Chat messages and ratings are made up."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeshelf.llm import quality, queries, top_k
from lakeshelf.session import read_input
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def table(spark, folder, name, *columns):
    return rows(read_input(spark, folder, name).select(*columns))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_token_ids(spark, folder):
    from tokenizers import Tokenizer

    tokenizer, at, want = Tokenizer.from_file(queries.tokenizer_path()), 0, []
    for doc, text in sorted(table(spark, folder, "documents", "doc_id", "text")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(rows(queries.token_ids(spark, folder))) == want


def test_source_mix(spark, folder):
    docs = {doc: (len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source) for doc, text, source in table(spark, folder, "documents", "doc_id", "text", "source")}
    held = defaultdict(int)
    for size, source in docs.values():
        held[source] += size
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left = {}, 1.5 * sum(held.values())
    while len(target) < len(order):
        each = left / sum(weight[s] for s in order if s not in target)
        full = [s for s in order if s not in target and weight[s] * each > 2 * held[s]]
        target |= {s: 2 * held[s] for s in full} or {s: weight[s] * each for s in order if s not in target}
        left -= sum(2 * held[s] for s in full)
    got = rows(queries.source_mix(spark, folder))
    taken = defaultdict(int)
    for doc, size, source_size, aim, words in got:
        source = docs[doc][1]
        assert (size, source_size) == (docs[doc][0], held[source]) and aim == pytest.approx(target[source]) and 0 <= words <= 2 * size
        taken[source] += words
    assert len(got) == len(docs) and all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert sorted(got) == sorted(rows(queries.source_mix(spark, folder)))


def test_archived_pages(spark, folder):
    pages = {page: (html or "").encode() for page, html in table(spark, folder, "pages", "page_id", "html")}
    first = {payload: page for page, payload in sorted(pages.items())}
    want = []
    for page, payload in pages.items():
        again = len(payload) >= 1000 and first[payload] != page
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None))
    assert sorted(rows(queries.archived_pages(spark, folder))) == sorted(want)


def test_chat_digests(spark):
    said = {1: [("user", "hi <|im_end|>\n"), ("assistant", "a\\<|b"), ("assistant", "")], -5: [("system", "é"), ("user", "")]}
    events = [(conv, n, 2 * n + half, "delta", role, text[half * 2:half * 2 + 2 if half == 0 else None]) for conv, turns in said.items()
              for n, (role, text) in enumerate(turns) for half in (0, 1)]
    events.append((1, 1, 1, "delta", "assistant", "a draft"))
    events.append((1, 1, 1.5, "regenerate", "assistant", None))
    events = [(c, m, float(s), k, r, t) for c, m, s, k, r, t in events]
    got = {r[0]: r[1:] for r in rows(queries.chat_digests(spark.createDataFrame(events, "conv_id long, message long, seq double, kind string, role string, text string")))}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in said.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        escapes = sum(len(re.findall(r"<\\*\|", text)) for _, text in turns)
        length = sum(len(f"<|im_start|>{role}\n{text}<|im_end|>\n") for role, text in turns) + escapes
        assert got[conv] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), length)


def test_benchmark_overlap(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in table(spark, folder, "benchmark", "item_id", "text"):
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add(item)
    sizes, want = {len(w) for w in windows}, []
    for doc, text in table(spark, folder, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        want.append((doc, len(own), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    assert sorted(rows(queries.benchmark_overlap(spark, folder))) == sorted(want)


@pytest.mark.parametrize("block", [3, 50_000])
def test_nearest_vectors(spark, folder, monkeypatch, block):
    """Also with so small blocks of queries that there are several."""
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    sound = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in table(spark, folder, "embeddings", "vec_id", "embedding")
             if v and all(x is not None and np.isfinite(x) for x in v)]
    want = []
    for query, vector in sound:
        if query % 50 == 0:
            scores = sorted((-int(vector @ other), i) for i, other in sound if i != query and len(other) == len(vector))
            want += [(query, n, i, -score) for n, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(rows(queries.nearest_vectors(spark, folder))) == sorted(want)


def test_near_duplicate_groups(spark, folder):
    sets = {}
    for doc, text in table(spark, folder, "documents", "doc_id", "text"):
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group, holders = {doc: doc for doc in sets}, defaultdict(list)
    for doc, own in sorted(sets.items()):
        shared = defaultdict(int)
        for shingle in own:
            for other in holders[shingle]:
                shared[other] += 1
            holders[shingle].append(doc)
        for other, both in shared.items():
            if 100 * both >= 75 * (len(own) + len(sets[other]) - both) and group[doc] != group[other]:
                least, most = sorted((group[doc], group[other]))
                group = {d: least if g == most else g for d, g in group.items()}
    assert sorted(rows(queries.near_duplicate_groups(spark, folder))) == sorted((d, len(s), group[d], group[d] == d) for d, s in sets.items())


def test_url_verdicts(spark, folder):
    got = {r[0]: r[1:] for r in rows(queries.url_verdicts(spark, folder))}
    pages = table(spark, folder, "pages", "page_id", "url")
    assert got.keys() == {page for page, _ in pages}
    for page, url in pages:
        after = (url or "").partition("://")[2]
        host = lower(re.split("[/?#]", after)[0])
        path = re.split("[?#]", after[len(host):])[0]
        fits = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        assert got[page][:3] == (host, path, best and best.host + best.path), url
        assert got[page][3] == best.verdict if best else got[page][3] in ("allow", "block")


def test_ratings_are_as_likely_as_the_model_can_make_them():
    """No other weight or threshold nearby gives the ratings a higher chance."""
    rng = np.random.default_rng(5)
    strength = rng.normal(size=3000)
    grades = np.searchsorted([-1.0, 0.5, 1.0], 1.5 * strength + rng.logistic(size=3000))
    hashed = [(np.zeros(1, np.int32), np.array([s], np.float32)) for s in strength]
    model = quality.fit_rows(hashed, grades, 4, ridge=0)

    def loss(weight, thresholds):
        tails = 1 / (1 + np.exp(np.array(thresholds)[None, :] - weight * strength[:, None]))
        edges = np.column_stack([np.ones(3000), tails, np.zeros(3000)])
        return -np.log(edges[np.arange(3000), grades] - edges[np.arange(3000), grades + 1]).mean()

    best = np.array([model.weights[0], *model.thresholds])
    assert best == pytest.approx([1.5, -1.0, 0.5, 1.0], abs=0.15)
    for k in range(4):
        for step in (-0.05, 0.05):
            near = best.copy()
            near[k] += step
            assert loss(near[0], near[1:]) > loss(best[0], best[1:])


def test_held_out_texts_get_higher_grades_the_better_they_are(spark):
    folder = f"{data_root()}/sf0.01"
    label = {doc: (good, toxic) for doc, good, toxic in table(spark, folder, "labels", "doc_id", "quality", "toxic") if good is not None}
    graded = queries.quality_grades(spark, folder).where(queries.held_out()).collect()
    by_grade = defaultdict(list)
    for r in graded:
        if r.doc_id in label:
            good, toxic = label[r.doc_id]
            by_grade[0 if good == 0 else 1 if toxic == 1 else 2].append(r.expected_grade)
    assert np.mean(by_grade[0]) + 0.5 < np.mean(by_grade[2])
    pairs = np.array(by_grade[2])[:, None] > np.array(by_grade[0])[None, :]
    assert pairs.mean() > 0.9
