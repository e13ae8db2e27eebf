"""Plan shape: left joins only, pruned scans, no Python, small-side plans without shuffles."""

import pytest

from pyspark.sql import functions as F
from snapdiff.operators.history import dimension_from_snapshots
from snapdiff.operators.inspect import column_change_counts
from snapdiff.operators.load import load_batches
from frames import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def staff(spark):
    folder = data_dir("sf0.001")
    return (
        spark.read.parquet(f"{folder}/staff_prev.parquet"),
        spark.read.parquet(f"{folder}/staff_curr.parquet"),
    )


def final_plan(df):
    """The plan that adaptive execution ended with."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def dealt_by_whole_rows(df):
    return [line for line in final_plan(df).splitlines() if "Exchange hashpartitioning(" in line and "first_name" in line]


def test_loading_batches_does_not_move_whole_rows_again_to_drop_copies(spark, staff, no_auto_broadcast):
    prev, curr = staff
    loaded = load_batches(prev, curr.withColumn("batch_no", F.lit(1)), "emp_id", "updated_at", "batch_no", prev.columns)
    assert not dealt_by_whole_rows(loaded.master) and not dealt_by_whole_rows(loaded.audit)


def test_dimension_does_not_move_whole_rows_again_to_drop_copies(spark, staff, no_auto_broadcast):
    assert not dealt_by_whole_rows(dimension_from_snapshots(*staff, "emp_id", "updated_at", "2026-09-01", "2026-10-31"))


def test_column_changes_are_summed_in_parts_of_bounded_size(spark, no_auto_broadcast):
    prev = spark.range(4000).select(F.when(F.col("id") % 8 == 7, F.col("id")).otherwise(0).alias("k"), F.col("id").alias("v"))  # most rows have one key
    curr = prev.withColumn("v", F.col("v") + 1)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        counts = column_change_counts(prev, curr, "k")
        p = final_plan(counts)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert "REBALANCE_PARTITIONS_BY_COL" in p and "skewed" in p
    assert [tuple(r) for r in counts.collect()] == [("v", 3500 * 3500 - 3000 + 500)]
