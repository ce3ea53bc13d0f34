"""Manifests, packing and hard negatives against brute force. All texts, ids and vectors are made up for the tests."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import hard_negatives, merkle, packing, queries

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def path_of(levels, place):
    for level in levels[:-1]:
        first = place // 3 * 3
        yield level[first:place], level[place + 1:first + 3]
        place //= 3


def sources_and_ids():
    """Trees of one to 100 rows, ids far apart, negative ids, and nulls in every column."""
    rows = [(k * 97, "many", "en", k, f"text {k}\nend") for k in range(100)]
    rows += [(5, "é", None, None, None), (5, None, "de", 3, "ü\n\n"), (6, None, "de", 3, ""), (-70, "b", "x", 1, "a"), (1 << 40, "b", "x", 1, "b\n"), (3, "b", None, 1, "c")]
    return rows + [(k, f"s{k % 7}", "en", 1, str(k)) for k in range(200, 240)]


@pytest.mark.parametrize("levels", [1, 2, merkle.LEVELS])
def test_manifest_equals_a_tree_built_in_order(spark, monkeypatch, levels):
    """Also when tasks reduce few levels at once."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = sources_and_ids()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([sha(*map(field, r)) for r in groups[s]]) for s in names}
    top = levels_of([trees[s][-1][0] for s in names])
    want = set()
    for number, source in enumerate(names):
        for place, row in enumerate(groups[source]):
            path = [*path_of(trees[source], place), *path_of(top, number)]
            found = trees[source][0][place] if row[0] % 2 else sha(*map(field, [*row[:4], row[4] and row[4].replace("\n", "")]))
            folded = found
            for left, right in path:
                folded = sha(*left, folded, *right)
            siblings = sha(*(node for left, right in path for node in left + right))
            want.add((row[0], trees[source][0][place], trees[source][-1][0], top[-1][0], siblings, folded, folded == top[-1][0]))
    copy = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = queries.audited_documents(spark.createDataFrame(rows, DOCS).withColumn("found_text", copy).repartition(5))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert set(map(tuple, got.collect())) == want and len(want) == len(rows)


def test_manifest_of_repeated_and_missing_ids(spark):
    """One row stands for all that share group and id; a table without rows has no root."""
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "a", "x"), (None, "a", "z"), (None, "a", "z"), (1, None, "y")], "id long, path string, root string")
    rows = rows.withColumn("leaf", merkle.row_digest("id", "root"))
    got = merkle.manifest(rows, "path", "id", "leaf", ["id"]).withColumn("folded", merkle.fold("leaf")).collect()
    least = min(sha("1:1", "1:x"), sha("1:1", "1:y"))
    assert sorted((r.leaf for r in got)) == sorted([least, sha("-", "1:z"), sha("1:1", "1:y")])
    assert len({r.root for r in got}) == 1 and all(r.folded == r.root for r in got)
    assert merkle.manifest(rows.limit(0), "path", "id", "leaf", ["id"]).collect() == []


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = ["Plain words, and more.", None, "", "a  b\n\n c \n", "\n x\ny, z.,\t, don't WE'VE  12,5 ..,, a.,b ", "a\x1cb\x85c d 한 é é <|endoftext|>x", " ",
         " ".join(f"w{k}" for k in range(3000))]


def test_pieces_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    pieces = defaultdict(list)
    for r in packing.token_pieces(docs, vocabulary(), capacity=100).orderBy("doc_id", "piece").collect():
        assert (r.piece, r.start) == (len(pieces[r.doc_id]), sum(map(len, pieces[r.doc_id]))) and r.length == len(r.ids) // 4
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    for k, text in enumerate(TEXTS):
        assert sum(pieces[k], []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(p) == 100 for p in pieces[k][1:]) and 0 < len(pieces[k][0]) <= 100


def best_fit_by_hand(lengths, capacity):
    """Number of sequences when pieces are placed one after another, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(4))
def test_packing_is_best_fit_without_gaps(spark, seed):
    """Also when a third of the pieces have the same length and are equal rows."""
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101 if seed else 40, 600).tolist() + [33] * 300 + [100] * 5
    rows = [(k % 500, n, "clash", "clash") for k, n in enumerate(lengths[:600])] + [(7, n, None, None) for n in lengths[600:]]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length int, per string, number string").repartition(4), capacity=100)
    assert packed.columns == ["doc_id", "length", "per", "number", "sequence_id", "offset"]
    places = defaultdict(list)
    for r in packed.collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for own in places.values() for _, n in own) == sorted(lengths)
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 100
    assert len(places) == best_fit_by_hand(lengths, 100)


def test_packing_refuses_pieces_that_do_not_fit(spark):
    pieces = spark.createDataFrame([(5,), (101,)], "length int")
    with pytest.raises(ValueError, match="101"):
        packing.pack(pieces, capacity=100)
    assert packing.pack(pieces.limit(0)).collect() == []


def test_sequences_hold_all_tokens_in_order(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    packed = packing.pack(packing.token_pieces(docs, vocabulary(), capacity=64), capacity=64)
    pieces = defaultdict(list)
    for r in packed.collect():
        pieces[r.sequence_id].append((r.offset, bytes(r.ids)))
    rows = packing.sequences(packed).collect()
    assert {r.sequence_id: bytes(r.ids) for r in rows} == {s: b"".join(ids for _, ids in sorted(own)) for s, own in pieces.items()}
    assert all(sum(r.lengths) == len(r.ids) // 4 <= 64 for r in rows)


def test_packed_documents_report_checksums_of_their_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([*enumerate(TEXTS), (9, TEXTS[-1])], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(vocabulary())
    rows = queries.packed_documents(spark, str(tmp_path)).collect()
    for r in rows:
        ids = [*tokenizer.encode((TEXTS[-1] if r.doc_id == 9 else TEXTS[r.doc_id]) or "", add_special_tokens=False).ids, 2]
        assert zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows) > len(TEXTS)


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    points = np.array(list(np.ndindex(*[1 << bits] * dims)))
    index = hard_negatives.hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block, part", [(hard_negatives.BLOCK_ROWS, hard_negatives.PART_ANCHORS), (100, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, part):
    """Also with many blocks, few anchors at a time, and a third of all rows with the same vector."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", part)
    rng = np.random.default_rng(4)
    rows = [(k, int(rng.integers(3)), rng.integers(-9, 20, 10).tolist()) for k in range(800)] + [(1000 + k, k % 2, [4] * 10) for k in range(400)] + [(3000, 8, [5] * 10)]
    odd = [(None, 1, [9] * 10), (50, 2, None), (4000, None, [9] * 10), (4001, 1, [9, None]), (4050, 1, []), (4100, 1, [1, 2]), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("block", F.lit("clash"))
    want, vectors = set(), np.array([v for _, _, v in rows])
    for anchor, label, vector in rows:
        if anchor % 50:
            continue
        scores = vectors @ np.array(vector)
        ranked = sorted((-int(s), i, own) for s, (i, own, _) in zip(scores, rows) if i != anchor)
        for positive, named, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -positive <= 100 * -r[0] <= 95 * -positive][:3]
            want |= {(anchor, named, k + 1, i, -positive, -s) for k, (s, i, _) in enumerate(near)}
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_zone_maps_leave_out_blocks_without_fitting_rows():
    """An anchor's window opens only where a block's bounds reach it."""
    anchors = np.array([[1.0, -2.0], [3.0, 0.0]])
    windows = hard_negatives.Windows(np.array([1, 2]), np.zeros(2), anchors, np.full((2, 1), 10.0), np.full((2, 1), 12.0), True, 3)
    # Inner products with points of the box: -9 to -1 for the first anchor, 3 to 9 and then 9 to 15 for the second.
    assert windows.open(np.array([1.0, 2.0]), np.array([3.0, 5.0])).tolist() == []
    assert windows.open(np.array([3.0, 2.0]), np.array([5.0, 5.0])).tolist() == [1]
