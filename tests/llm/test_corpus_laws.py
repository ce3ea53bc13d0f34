"""Group names without weight, long repeated addresses, and vectors without components. All texts are made up for the tests."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import archives, queries, top_k, toxicity, url_rules
from lakeshelf.session import read_input


def test_texts_without_group_names_get_one():
    named, swapped = toxicity.name_groups([b"just", b"words"], toxicity.IDENTITY_TERMS)
    terms = {t.encode() for kind in toxicity.IDENTITY_TERMS.values() for t in kind}
    assert named[:2] == swapped[:2] == [b"just", b"words"] and named[2] != swapped[2] and {named[2], swapped[2]} <= terms
    assert toxicity.name_groups([b"men", b"x"], toxicity.IDENTITY_TERMS) == ([b"men", b"x"], [b"women", b"x"])
    assert toxicity.name_groups([b"x"], {}) == ([b"x"], [b"x"])


def test_neutral_mentions_of_groups_stay_neutral(spark):
    """Labelled texts whose abuse resembles group names, none of which they contain.

    Without the penalty the names share the weight of the abuse that they look like.
    """
    rng = np.random.default_rng(8)
    plain = [f"{c}{k}word" for c in "qxz" for k in range(60)]
    rows = [(" ".join([*rng.choice(plain, 12), *([("muslimyz", "chineseyz", "mexicanyz")[k // 3 % 3]] if k % 3 == 0 else [])]), int(k % 3 == 0)) for k in range(600)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    neutral = spark.createDataFrame([(f"{' '.join(rng.choice(plain, 6))} {name}",) for _ in range(20) for name in ("muslim", "chinese", "mexican")], "text string")
    wrong = {}
    for fairness in (0.0, 10.0):
        model = toxicity.fit(labelled, fairness=fairness)
        wrong[fairness] = toxicity.score(neutral, model).where(F.col("toxicity") >= 0.5).count()
        assert toxicity.score(labelled.where("toxic = 1"), model).where("toxicity >= 0.5").count() == 200
    assert wrong[10.0] < wrong[0.0] / 2


def test_registered_toxicity_model_finds_held_out_texts(spark):
    """Whole small tables: most toxic texts that the model never saw, and hardly any clean one."""
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = read_input(spark, data_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    share = {r.toxic: r.share for r in rows.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.6 and share[0] < 0.05


def test_a_long_address_repeated_is_mined_in_seconds(spark):
    """Its 40 parts would have a trillion combinations."""
    address = "http://bad.org/" + "/".join(f"part{k}x" for k in range(40))
    fine = [(f"http://good.org/{k}", False) for k in range(30)]
    start = time.monotonic()
    mined = url_rules.mine(spark.createDataFrame([(address, True)] * 20 + fine, "url string, blocked boolean"))
    pages = [address, "http://x.com/part7x", "http://good.org/9", "http://org"]
    rows = url_rules.judge(spark.createDataFrame([(p,) for p in pages], "url string"), [], mined).collect()
    assert {r.url: r.verdict for r in rows} == dict(zip(pages, ["block", "block", "allow", "allow"]))
    assert mined.count() < 10 and time.monotonic() - start < 60


def test_url_rules_without_pages_or_labels(spark):
    nothing = spark.createDataFrame([], "url string, blocked boolean")
    mined = url_rules.mine(nothing)
    assert mined.collect() == [] == url_rules.judge(nothing.drop("blocked"), [], mined).collect()


@pytest.mark.parametrize("empty", [[], None])
def test_vectors_without_components_have_no_match(spark, empty):
    rows = spark.createDataFrame([(0, empty), (1, [1]), (2, [2]), (50, [3])], "vec_id long, vector array<long>")
    asked = F.col("vec_id") % 50 == 0
    assert [tuple(r) for r in top_k.top_k(rows, asked, k=1).collect()] == [(50, 1, 2, 6)]
    assert top_k.top_k(rows.limit(0), asked).collect() == []


@pytest.mark.parametrize("path, uri", [("s3a://bucket/a b", "s3://bucket/a b"), ("s3n://x", "s3://x"), ("file:/tmp/s3a://x", "file:/tmp/s3a://x"), ("hdfs://host/x", "hdfs://host/x")])
def test_archives_name_stores_as_their_reader_does(path, uri):
    assert archives.storage_uri(path) == uri


def test_archives_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages, str(tmp_path / "a"))).collect() == []
