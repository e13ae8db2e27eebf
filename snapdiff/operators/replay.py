"""Replaying a change feed onto a snapshot, without a loop over batches.

The running state after batch b holds, per key, the candidate that is greatest
by (event time, batch number, ingest time), NULL time lowest, where the seed
snapshot counts as batch 0. Taking that maximum is associative, so the state
before any batch is a prefix maximum over batches. Candidates are first reduced
to one per (key, batch) by a partially aggregated ``max``; a window over each
key's at most (batches + 1) rows then gives the state every batch saw. Nothing
iterates on the driver, and a key's share of the feed does not matter after
the first aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.fingerprint import digest_bin
from snapdiff.functions.names import fresh_names, qcol
from snapdiff.operators.diff import FLAG_COL, INSERT, NO_CHANGE, UPDATE, resolve_load_ts, LOAD_TS_COL


def _candidates(df, key, ts_col, batch, ingest, payload, types, digest_name):
    return df.where(qcol(key).isNotNull()).select(
        qcol(key).alias("_rk"),
        batch.alias("_rb"),
        F.struct(
            qcol(ts_col).alias("t"),
            batch.alias("b"),
            ingest.alias("i"),
            digest_bin([(qcol(c), types[c]) for c in payload]).alias("d"),
        ).alias(digest_name),
    )


def replay_labels(
    seed: DataFrame,
    feed: DataFrame,
    key: str,
    ts_col: str,
    batch_col: str,
    ingest_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Label every feed row against the state left by all earlier batches.

    ``columns`` are the record columns (key included) shared by seed and feed.
    The state starts as the seed's greatest-``ts_col`` row per key. A feed row
    of batch b is ``I`` when its key is NULL or absent from the state before b,
    ``NC`` when every other column equals the state row, else ``U``. Output:
    ``batch_col``, ``columns``, ``cdc_flag``; one row per feed row.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    payload = [c for c in columns if c != key]
    best, before = fresh_names(["_best", "_state"], list(feed.columns) + list(seed.columns))
    seed_c = _candidates(
        seed, key, ts_col, F.lit(0).cast("long"), F.lit(None).cast(types[ingest_col]), payload, types, best
    )
    feed_c = _candidates(
        feed, key, ts_col, qcol(batch_col).cast("long"), qcol(ingest_col), payload, types, best
    )
    per_batch = seed_c.unionByName(feed_c).groupBy("_rk", "_rb").agg(F.max(best).alias(best))
    w = Window.partitionBy("_rk").orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    state = per_batch.withColumn(before, F.max(best).over(w)).where(F.col("_rb") > 0).select(
        "_rk", "_rb", F.col(before).getField("d").alias(before)
    )
    cd = fresh_names(["_digest"], feed.columns)[0]
    rows = feed.select(
        qcol(batch_col),
        *[qcol(c) for c in columns],
        digest_bin([(qcol(c), types[c]) for c in payload]).alias(cd),
    )
    joined = rows.join(
        state,
        on=(qcol(key) == F.col("_rk")) & (qcol(batch_col).cast("long") == F.col("_rb")),
        how="left",
    )
    flag = (
        F.when(F.col(before).isNull(), F.lit(INSERT))
        .when(F.col(before) == F.col(cd), F.lit(NO_CHANGE))
        .otherwise(F.lit(UPDATE))
    )
    return joined.select(qcol(batch_col), *[qcol(c) for c in columns], flag.alias(FLAG_COL))


def replayed_state_index(
    seed: DataFrame,
    feed: DataFrame,
    key: str,
    ts_col: str,
    batch_col: str,
    ingest_col: str,
    payload: Sequence[str],
) -> DataFrame:
    """Per non-NULL key of seed or feed, the payload digest of the row that
    wins after the whole feed: greatest time, feed rows over seed rows on ties,
    then greater (batch, ingest time). Columns ``_rk`` and ``_state``."""
    types = {f.name: f.dataType for f in feed.schema.fields}
    best = fresh_names(["_best"], list(feed.columns) + list(seed.columns))[0]
    seed_c = _candidates(
        seed, key, ts_col, F.lit(0).cast("long"), F.lit(None).cast(types[ingest_col]), payload, types, best
    )
    feed_c = _candidates(
        feed, key, ts_col, qcol(batch_col).cast("long"), qcol(ingest_col), payload, types, best
    )
    return (
        seed_c.unionByName(feed_c)
        .groupBy("_rk")
        .agg(F.max(best).alias(best))
        .select("_rk", F.col(best).getField("d").alias("_state"))
    )


def diff_against_replay(
    seed: DataFrame,
    feed: DataFrame,
    curr: DataFrame,
    key: str,
    ts_col: str,
    batch_col: str,
    ingest_col: str,
    *,
    load_ts=None,
) -> DataFrame:
    """Label ``curr`` against the state the feed leaves when replayed onto
    ``seed``: ``I`` for NULL or unknown keys, ``NC`` when the state reproduces
    the row, else ``U``. One output row per current row."""
    payload = [c for c in curr.columns if c != key]
    state = replayed_state_index(seed, feed, key, ts_col, batch_col, ingest_col, payload)
    types = {f.name: f.dataType for f in curr.schema.fields}
    cd = fresh_names(["_digest"], curr.columns)[0]
    rows = curr.withColumn(cd, digest_bin([(qcol(c), types[c]) for c in payload]))
    joined = rows.join(state, on=qcol(key) == F.col("_rk"), how="left")
    flag = (
        F.when(F.col("_state").isNull(), F.lit(INSERT))
        .when(F.col("_state") == F.col(cd), F.lit(NO_CHANGE))
        .otherwise(F.lit(UPDATE))
    )
    ts = resolve_load_ts(curr, load_ts)
    return joined.select(*[qcol(c) for c in curr.columns], flag.alias(FLAG_COL), ts.alias(LOAD_TS_COL))
