"""Loading batches into the master, against a loop over them in plain Python."""

import pytest
from frames import data_dir, spark_rows

from snapdiff.operators.load import load_batches
from snapdiff.plans import hr


def image(rows):
    newest = max((r.updated_at is not None, r.updated_at or 0) for r in rows)
    return newest, frozenset(repr(tuple(r[c] for c in hr.STAFF_COLUMNS)) for r in rows if (r.updated_at is not None, r.updated_at or 0) == newest)


def images(rows):
    by_key = {}
    for r in rows:
        if r.emp_id is not None:
            by_key.setdefault(r.emp_id, []).append(r)
    return {k: image(v) for k, v in by_key.items()}


def plain_load(seed, feed):
    master, tally, changed = images(seed), [], 0
    for number in sorted({r.batch_no for r in feed}):
        rows = [r for r in feed if r.batch_no == number]
        found, kinds = images(rows), dict.fromkeys(("inserted", "updated", "unchanged", "late"), 0)
        for key, new in found.items():
            old = master.get(key)
            kind = "inserted" if old is None else "late" if new[0] < old[0] else "unchanged" if new == old else "updated"
            kinds[kind] += 1
            if kind in ("inserted", "updated"):
                master[key] = new
                changed += len(new[1])
        nulls = sum(r.emp_id is None for r in rows)
        tally.append((number, len(rows), nulls, len(rows) - nulls - sum(len(x[1]) for x in found.values()), *kinds.values(), len(master)))
    return master, tally, changed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_as_a_loop_over_batches(spark, scale):
    seed, feed = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("staff_prev", "staff_batches"))
    args = hr.EMP_KEY, hr.EVENT_TIME_COL, hr.BATCH_COL, hr.STAFF_COLUMNS
    loaded = load_batches(seed, feed, *args)
    master, tally, changed = plain_load(seed.collect(), feed.collect())
    assert sorted(map(tuple, loaded.tally.collect())) == tally
    whole = loaded.master.checkpoint()
    assert images(whole.collect()) == master and whole.count() == sum(len(x[1]) for x in master.values())
    assert loaded.audit.count() == changed
    assert loaded.rejected.count() == sum(t[2] for t in tally)
    # A load that goes on from the middle, and one that repeats batches, lead to the same master.
    half = load_batches(seed, feed.where("batch_no <= 30"), *args).master.checkpoint()
    for start in (half, whole):
        assert spark_rows(load_batches(start, feed, *args).master) == spark_rows(whole)
