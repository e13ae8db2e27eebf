"""Quality votes: held-out accuracy on tables, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from snapdiff.llm.quality import fit_quality, score_quality


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model).join(labels.where(held_out), "doc_id")
    shares = {r.quality: r.kept for r in scored.groupBy("quality").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.03


def test_odd_rows_get_a_score(spark):
    good = "The quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(i, good + f" number {i}") for i in range(20)] + [(i, "BUY!! NOW!! " * 20) for i in range(20, 30)]
    rows += [(30, None), (31, ""), (None, good), (3, good), (32, "word " * 300_000), (33, "x")]
    docs = spark.createDataFrame([(i, t, 5, "n") for i, t in rows], "doc_id long, text string, score int, label string")
    labels = spark.createDataFrame(
        [(i, int(i < 20)) for i in range(30)] + [(31, None), (None, 1), (2, 0), (99, 1), (5, 1)], "doc_id long, quality int"
    )
    model = fit_quality(docs, labels)
    assert len(model.labels) == 29  # one id is labelled both ways
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "label", "score"] and scored.count() == len(rows)
    scores = [(r.doc_id, r.text, r.score) for r in scored.collect()]
    assert all(0 <= s <= 1 for *_, s in scores)
    assert all(s > 0.9 for _, t, s in scores if (t or "").startswith(good))
    assert all(s < 0.1 for _, t, s in scores if (t or "").startswith("BUY"))
    assert {s for _, t, s in scores if not t} == {19 / 29}
    assert score_quality(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_held_against_a_document(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, model).collect()] == [1.0]


def test_examples_stay_within_their_bound(tables):
    assert len(fit_quality(*tables, max_examples=50).labels) == 50
