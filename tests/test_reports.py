"""Report helpers and estimators on small built tables."""

from pyspark.sql import functions as F

from snapdiff import (
    approx_distinct,
    hot_keys,
    update_share,
    key_audit,
    ordered,
    row_counts,
)


def test_row_counts_count_every_row(spark):
    prev = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    curr = spark.createDataFrame([(2,)], "k bigint")
    assert {r.side: r.row_count for r in row_counts(prev, curr).collect()} == {"prev": 3, "curr": 1}


def test_ordered_puts_null_keys_first_and_limits(spark):
    df = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (2, "b")], "k bigint, v string")
    assert [r.k for r in ordered(df, "k").collect()] == [None, 1, 2, 3]
    assert [r.k for r in ordered(df, ["k"], 2).collect()] == [None, 1]
    assert "TakeOrderedAndProject" in ordered(df, "k", 2)._jdf.queryExecution().executedPlan().toString()


def test_key_audit_reports_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "x"), (None, "x")], "k bigint, v string")
    got = {(r.k, r.row_count, r.distinct_rows) for r in key_audit(df, "k", "t").collect()}
    assert got == {(1, 3, 2), (None, 2, 1)}


def test_estimates_on_built_tables(spark):
    df = spark.range(5000).select((F.col("id") % 1000).alias("k"), F.col("id").alias("v"))
    est = approx_distinct(df, "k").first().approx_keys
    assert abs(est - 1000) <= 20
    skewed = spark.range(10000).select(F.when(F.col("id") < 2000, F.lit(7)).otherwise(F.col("id")).alias("k"))
    hot = {r.k: r.share for r in hot_keys(skewed, "k").collect()}
    assert list(hot) == [7] and abs(hot[7] - 0.2) < 0.02
    prev = spark.createDataFrame([(i, "x") for i in range(100)], "k bigint, v string")
    curr = spark.createDataFrame([(i, "y" if i < 25 else "x") for i in range(100)], "k bigint, v string")
    assert update_share(prev, curr, "k").first().update_share == 0.25


def test_one_key_with_most_rows_counts_in_full(spark):
    prev = spark.range(3000).select("id", F.lit("x").alias("v"))
    curr = prev.union(spark.range(7000).select(F.lit(5).cast("long"), F.lit("y")))
    assert update_share(prev, curr, "id").first().update_share == 0.7
    assert [tuple(r) for r in hot_keys(curr, "id").collect()] == [(5, 0.7001)]
    assert hot_keys(curr.limit(0), "id").count() == 0
    assert update_share(prev.limit(0), curr, "id").first().update_share is None
