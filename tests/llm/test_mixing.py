"""Temperature mixing: weights, limits and blocks against plain arithmetic."""

import math

import pytest
from pyspark.sql import functions as F

from snapdiff.llm.mixing import choose_temperature, mix_sources


def shares_of(spark, shares):
    return spark.createDataFrame([(float(s),) for s in shares], "share double")


def weights(shares, t):
    powers = [s**t for s in shares]
    return [p / sum(powers) for p in powers]


def test_the_exponent_meets_the_entropy_or_the_repetition_limit(spark):
    shares = [0.5, 0.3, 0.15, 0.05]
    entropy = lambda w: -sum(x * math.log(x) for x in w) / math.log(len(w))
    even = choose_temperature(shares_of(spark, shares), evenness=0.95, max_repeats=100)
    assert entropy(weights(shares, even.exponent)) == pytest.approx(0.95, abs=1e-4)
    bound = choose_temperature(shares_of(spark, shares), evenness=0.99, max_repeats=2)
    assert (0.5 / 0.05) ** (1 - bound.exponent) == pytest.approx(2, abs=1e-4)
    assert choose_temperature(shares_of(spark, shares), evenness=0.1, max_repeats=9).exponent == 1
    fixed = choose_temperature(shares_of(spark, shares), evenness=1.0, max_repeats=3, budget=1.0)
    repeats = [w / s for w, s in zip(weights(shares, fixed.exponent), shares, strict=True)]
    assert max(repeats) == pytest.approx(3, abs=1e-3)
    with pytest.raises(ValueError, match="repeats documents"):
        choose_temperature(shares_of(spark, shares), 0.9, max_repeats=1, budget=2)


def test_every_document_is_used_and_every_block_has_the_weights(spark):
    sizes = {"big": 16_000, "mid": 4000, None: 2000}
    rows = [(i, s, "a b c", 7) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_block int").withColumn("bucket", F.lit(1))
    mixed = mix_sources(docs, evenness=1.0, max_repeats=3, blocks=8).cache()
    assert mixed.columns == ["doc_id", "source", "text", "bucket", "mix_copy", "mix_block", "mix_rank"]
    uses = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs")).collect()}
    assert {s: r.docs for s, r in uses.items()} == sizes
    t = 1 - math.log(3) / math.log(8)
    for s, n in sizes.items():
        assert uses[s].n == pytest.approx(n * (16_000 / n) ** (1 - t), rel=0.02)
    in_block = mixed.groupBy("mix_block", "source").count().collect()
    assert len(in_block) == 24
    for r in in_block:
        assert r["count"] == pytest.approx(uses[r.source].n / 8, rel=0.25)
    assert mixed.groupBy("doc_id", "source", "mix_copy").count().where("count > 1").isEmpty()


def test_a_budget_leaves_out_the_rest_of_large_sources(spark):
    docs = spark.createDataFrame([(i, "a" if i < 9000 else "b", "x y") for i in range(10_000)], "doc_id long, source string, text string")
    used = {r.source: r["count"] for r in mix_sources(docs, evenness=1.0, max_repeats=9, budget=1.0).groupBy("source").count().collect()}
    assert used["a"] == pytest.approx(5000, rel=0.03) and used["b"] == pytest.approx(5000, rel=0.03)


def test_odd_rows_and_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "s", ""), (1, "s", ""), (2, "s", "w " * 100_000)], "doc_id long, source string, text string")
    mixed = mix_sources(docs, max_repeats=1.0)
    assert mixed.count() == 4
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.limit(1)).count() == 1
    assert "Python" not in mixed._jdf.queryExecution().toString()
