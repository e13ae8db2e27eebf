"""Audit sinks and the next-snapshot writer."""

import os
from collections import Counter

import pytest
from snapdiff.operators.merge import apply_changes
from snapdiff.sources.audit_table import  write_snapshot
from snapdiff.sources.snapshots import read_snapshot


@pytest.fixture
def pair(spark):
    prev = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id bigint, v string")
    curr = spark.createDataFrame([(1, "a"), (2, "c"), (3, "d"), (None, "n")], "id bigint, v string")
    return prev, curr


def test_apply_changes_upserts_and_keeps_absent_keys(spark, pair):
    prev, curr = pair
    got = Counter(tuple(r) for r in apply_changes(prev, curr, "id").collect())
    assert got == Counter({(1, "a"): 1, (2, "c"): 1, (3, "d"): 1, (None, "n"): 2})


def test_apply_changes_into_itself_is_identity(spark, pair):
    """Holds for tables without NULL keys; rows with NULL keys come from both
    sides, so they would appear twice."""
    prev, _ = pair
    prev = prev.where("id IS NOT NULL")
    doubled = prev.unionByName(prev.where("id = 1"))
    got = Counter(tuple(r) for r in apply_changes(doubled, doubled, "id").collect())
    assert got == Counter(tuple(r) for r in doubled.collect())


def test_new_snapshot_leaves_old_one_alone(spark, pair, workdir):
    prev, curr = pair
    old = os.path.join(workdir, "v1")
    prev.write.parquet(old)
    new = os.path.join(workdir, "v2")
    write_snapshot(apply_changes(spark.read.parquet(old), curr, "id"), new)
    assert spark.read.parquet(old).count() == 3
    assert spark.read.parquet(new).count() == 5
    with pytest.raises(Exception, match="already exists"):
        write_snapshot(curr, new)


def test_csv_snapshot_with_and_without_schema(spark, workdir):
    path = os.path.join(workdir, "snap.csv")
    with open(path, "w") as fh:
        fh.write("id,amount\n1,007\n2,200.5\n")
    inferred = read_snapshot(spark, path, "csv")
    assert dict(inferred.dtypes) == {"id": "int", "amount": "double"}
    typed = read_snapshot(spark, path, "csv", schema="id bigint, amount string")
    assert [r.amount for r in typed.orderBy("id").collect()] == ["007", "200.5"]
