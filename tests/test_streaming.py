"""Streaming jobs on small made-up feeds, including restarts from a checkpoint."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapdiff.streaming.feed import (
    count_changes_by_day,
    first_copies,
    keep_first_copies,
    label_feed,
    labelled_weights,
    read_daily_counts,
    read_late_rows,
    read_state,
    upsert_latest,
    write_append,
)

SCHEMA = "batch_no bigint, ingested_at timestamp, emp_id bigint, name string, updated_at timestamp"
RECORD = ["emp_id", "name", "updated_at"]


def ts(day, hour=0):
    return dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)


def stage(spark, root, batches):
    """Write each batch as its own file, file times in batch order."""
    for b, rows in batches.items():
        path = os.path.join(root, f"batch={b:03d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (1_700_000_000 + b, 1_700_000_000 + b))


def stream(spark, root):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(root)


@pytest.fixture
def prev(spark):
    return spark.createDataFrame(
        [(1, "ann", ts(1)), (2, "bob", ts(1)), (2, "bob", ts(1)), (3, "cy", ts(1))],
        "emp_id bigint, name string, updated_at timestamp",
    )


def test_stream_diff_and_restart(spark, prev, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {1: [(1, ts(2), 1, "ann", ts(1)), (1, ts(2), 4, "dee", ts(2))],
                       2: [(2, ts(3), 2, "rob", ts(3)), (2, ts(3), None, "x", ts(3))]})
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        df = label_feed(stream(spark, src), prev, "emp_id", carry=["batch_no"], drop=["ingested_at"])
        write_append(df, out, ck).awaitTermination()

    run()
    first = Counter((r.batch_no, r.emp_id, r.cdc_flag) for r in spark.read.parquet(out).collect())
    assert first == Counter({(1, 1, "NC"): 1, (1, 4, "I"): 1, (2, 2, "U"): 2, (2, None, "I"): 1})
    stage(spark, src, {3: [(3, ts(4), 3, "cy", ts(1))]})
    run()
    run()
    again = Counter((r.batch_no, r.emp_id, r.cdc_flag) for r in spark.read.parquet(out).collect())
    assert again == first + Counter({(3, 3, "NC"): 1})
    assert spark.read.parquet(out).select("batch_no", "load_timestamp").distinct().count() >= 3


def test_first_copies_across_and_within_batches(spark, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {
        1: [(1, ts(2, 5), 1, "ann", ts(1)), (1, ts(2, 3), 1, "ann", ts(1)), (1, ts(2, 4), None, "n", None)],
        2: [(2, ts(3), 1, "ann", ts(1)), (2, ts(3), None, "n", None), (2, ts(3), 2, "bob", ts(1))],
    })
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    write_append(first_copies(stream(spark, src), RECORD, ["batch_no", "ingested_at"]), out, ck).awaitTermination()
    got = {(r.emp_id, r.name): (r.batch_no, r.ingested_at.replace(tzinfo=dt.timezone.utc)) for r in spark.read.parquet(out).collect()}
    assert got == {(1, "ann"): (1, ts(2, 3)), (None, "n"): (1, ts(2, 4)), (2, "bob"): (2, ts(3))}


def test_upsert_latest_state_and_restart(spark, prev, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {
        1: [(1, ts(2), 1, "ann2", ts(2)), (1, ts(2), 2, "old", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))],
        2: [(2, ts(3), 3, "cy-a", ts(1)), (2, ts(3, 1), 3, "cy-b", ts(1)), (2, ts(3), None, "n", ts(5))],
    })
    root, ck = os.path.join(workdir, "state"), os.path.join(workdir, "ck")

    def run():
        upsert_latest(stream(spark, src), prev, "emp_id", "updated_at", "batch_no", "ingested_at", RECORD, root, ck).awaitTermination()

    run()
    state = {r.emp_id: r.name for r in read_state(spark, ck).collect()}
    assert state == {1: "ann2", 2: "bob", 3: "cy-b"}
    stage(spark, src, {3: [(3, ts(4), 4, "dee", None), (3, ts(4), 1, "late", ts(1))]})
    run()
    run()
    state = {r.emp_id: r.name for r in read_state(spark, ck).collect()}
    assert state == {1: "ann2", 2: "bob", 3: "cy-b", 4: "dee"}


def test_a_seed_cut_short_is_written_again(spark, prev, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {1: [(1, ts(2), 1, "ann2", ts(2))]})
    root, ck = os.path.join(workdir, "seed"), os.path.join(workdir, "ck")
    start = lambda seed: upsert_latest(stream(spark, src), seed, "emp_id", "updated_at", "batch_no", "ingested_at", RECORD, root, ck)
    os.makedirs(os.path.join(root, "_temporary"))  # what a lost attempt leaves behind
    start(prev).awaitTermination()
    files = set(glob.glob(os.path.join(root, "*.parquet")))
    start(prev).awaitTermination()
    assert files == set(glob.glob(os.path.join(root, "*.parquet")))
    assert {r.emp_id: r.name for r in read_state(spark, ck).collect()} == {1: "ann2", 2: "bob", 3: "cy"}


def test_a_seed_is_written_without_a_shuffle(spark, prev, workdir):
    src, root, ck = (os.path.join(workdir, name) for name in ("feed", "seed", "ck"))
    stage(spark, src, {1: [(1, ts(2), 1, "ann2", ts(2))]})
    newer = spark.createDataFrame([(2, "bo", ts(2)), (None, "n", ts(3)), (3, "cy-old", None)], prev.schema)
    upsert_latest(stream(spark, src), prev.unionByName(newer), "emp_id", "updated_at", "batch_no", "ingested_at", RECORD, root, ck).awaitTermination()
    # Every row with a key is there, as nothing was grouped before: the state picks the newest.
    assert sorted(r.name for r in spark.read.parquet(root).select("row.name").collect()) == ["ann", "bo", "bob", "bob", "cy", "cy-old"]
    assert {r.emp_id: r.name for r in read_state(spark, ck).collect()} == {1: "ann2", 2: "bo", 3: "cy"}


def test_first_copies_are_kept_over_restarts_with_their_values(spark, workdir):
    src, ck, out = (os.path.join(workdir, name) for name in ("feed", "ck", "out"))
    nan = F.when(F.col("emp_id") == 1, float("nan")).alias("rating")
    record = [*RECORD, "rating"]
    read = lambda: stream(spark, src).select("*", nan)

    def run():
        keep_first_copies(read(), record, ["batch_no", "ingested_at"], ck).awaitTermination()
        rows = read_state(spark, ck)
        assert rows.columns == ["batch_no", "ingested_at", *record]
        return sorted((r.batch_no, r.ingested_at.day, r.ingested_at.hour, str(r.emp_id), str(r.rating)) for r in rows.collect())

    stage(spark, src, {5: [(5, ts(5, 5), 1, "ann", ts(1)), (5, ts(5, 3), 1, "ann", ts(1)), (5, ts(5, 4), None, "n", None)]})
    assert run() == [(5, 5, 3, "1", "nan"), (5, 5, 4, "None", "None")]
    stage(spark, src, {6: [(6, ts(6), 1, "ann", ts(1)), (6, ts(6), 2, "bob", ts(1)), (4, ts(4), None, "n", None)]})
    assert run() == run() == [(4, 4, 0, "None", "None"), (5, 5, 3, "1", "nan"), (6, 6, 0, "2", "None")]
    write_append(first_copies(read(), record, ["batch_no", "ingested_at"]), out, os.path.join(workdir, "ck2")).awaitTermination()
    assert {(r.emp_id, str(r.rating)) for r in spark.read.parquet(out).collect()} == {(1, "nan"), (None, "None"), (2, "None")}


def test_daily_counts_drop_late_rows(spark, prev, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {
        1: [(1, ts(10), 1, "a", ts(10, 12)), (1, ts(10), 5, "e", ts(1))],
        2: [(2, ts(11), 6, "f", ts(7, 13)), (2, ts(11), 7, "g", ts(7, 11)), (2, ts(11), 7, "g", ts(7, 11)), (2, ts(11), 8, "h", None)],
        3: [(3, ts(12), 9, "i", ts(7, 13))],
    })
    root, ck = os.path.join(workdir, "counts"), os.path.join(workdir, "ck")

    def run():
        weighted, w = labelled_weights(stream(spark, src), prev, "emp_id", carry=["batch_no"], drop=["ingested_at"])
        count_changes_by_day(weighted, w, "updated_at", root, ck).awaitTermination()
        return {(r.window_start.day, r.cdc_flag): r.row_count for r in read_daily_counts(spark, root).collect()}

    # Batch 2 sees a greatest time of 10 Sep 12:00, less 72 h: 7 Sep 12:00. The two rows at
    # 11:00 are late, the one at 13:00 is not. Batch 3 keeps the same limit.
    assert run() == {(10, "U"): 1, (1, "I"): 1, (7, "I"): 2}
    # Later runs go on where the last one stopped, and neighbouring microseconds all count.
    close = [ts(10, 12) + dt.timedelta(microseconds=i) for i in range(500)]
    edge = [ts(7, 12), ts(7, 12) - dt.timedelta(microseconds=1)]
    stage(spark, src, {4: [(4, ts(13), 10, "j", t) for t in close + edge]})
    assert run() == run() == {(10, "U"): 1, (10, "I"): 500, (1, "I"): 1, (7, "I"): 3}
    assert sorted(r.dropped_rows for r in read_late_rows(spark, root).collect()) == [0, 0, 1, 2]


def test_daily_counts_tell_batches_apart_within_a_micro_batch(spark, prev, workdir):
    src = os.path.join(workdir, "feed")
    feed = {
        1: [(1, ts(10), 1, "a", ts(10, 12)), (1, ts(10), 5, "e", ts(1))],
        3: [(3, ts(11), 6, "f", ts(7, 13)), (3, ts(11), 7, "g", ts(7, 11)), (3, ts(11), 8, "h", None)],
        4: [(4, ts(12), 8, "h", None)],
        7: [(7, ts(12), 9, "i", ts(20)), (7, ts(12), 9, "i", ts(7, 11))],
    }
    stage(spark, src, feed)
    root, ck = os.path.join(workdir, "counts"), os.path.join(workdir, "ck")

    def run():
        together = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 3).option("recursiveFileLookup", "true").parquet(src)
        weighted, w = labelled_weights(together, prev, "emp_id", carry=["batch_no"], drop=["ingested_at"])
        query = count_changes_by_day(weighted, w, "updated_at", root, ck, batch_col="batch_no")
        query.awaitTermination()
        counts = {(r.window_start.day, r.cdc_flag): r.row_count for r in read_daily_counts(spark, root).collect()}
        return len(query.recentProgress), counts, {r.batch_id: r.dropped_rows for r in read_late_rows(spark, root).collect()}

    assert run() == (2, {(10, "U"): 1, (1, "I"): 1, (7, "I"): 1, (20, "I"): 1}, {0: 0, 1: 1, 3: 1})
    stage(spark, src, {8: [(8, ts(13), 9, "i", ts(17)), (8, ts(13), 9, "i", ts(16, 23))]})
    assert run()[1:] == ({(10, "U"): 1, (1, "I"): 1, (7, "I"): 1, (20, "I"): 1, (17, "I"): 1}, {0: 0, 1: 1, 3: 1, 4: 1})


def test_daily_counts_compute_no_column_they_do_not_count(spark, prev, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {1: [(1, ts(10), 1, "a", ts(10, 12))]})
    root, ck = os.path.join(workdir, "counts"), os.path.join(workdir, "ck")
    weighted, w = labelled_weights(stream(spark, src), prev, "emp_id", carry=["batch_no"], drop=["ingested_at"])
    weighted = weighted.withColumn("name", F.raise_error(F.concat(F.lit("computed "), "name")))
    count_changes_by_day(weighted, w, "updated_at", root, ck).awaitTermination()
    assert [r.row_count for r in read_daily_counts(spark, root).collect()] == [1]


def test_first_copies_can_forget_old_records(spark, workdir):
    src = os.path.join(workdir, "feed")
    stage(spark, src, {
        1: [(1, ts(1), 1, "ann", ts(1))],
        2: [(2, ts(2), 1, "ann", ts(1))],
        3: [(3, ts(20), 2, "bob", ts(1))],
        4: [(4, ts(21), 1, "ann", ts(1))],
    })
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    firsts = first_copies(
        stream(spark, src), RECORD, ["batch_no", "ingested_at"],
        expire_after_seconds=7 * 86400, arrival_col="ingested_at", arrival_delay="1 hour",
    )
    write_append(firsts, out, ck).awaitTermination()
    got = sorted((r.batch_no, r.emp_id) for r in spark.read.parquet(out).collect())
    # ann is repeated within a week (dropped), then again after three weeks (passes).
    assert got == [(1, 1), (3, 2), (4, 1)]
