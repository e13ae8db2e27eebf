"""Reducing a table to the newest row per key.

Both reducers aggregate instead of ranking in a window: partial aggregation
keeps one candidate per key and task before the shuffle, so a key that holds a
large share of the rows (an integration account, a resend storm) costs no more
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.fingerprint import digest_bin
from snapdiff.functions.names import fresh_names, qcol


def ordering(cols: Sequence[str | Column]) -> Column:
    """A struct that orders rows lexicographically by ``cols``, NULL lowest."""
    return F.struct(*[qcol(c) if isinstance(c, str) else c for c in cols])


def tie_breaker(df: DataFrame) -> Column:
    """A cheap hash of a row's hashable columns: a last ordering key that makes
    the choice among rows tied on every real ordering column repeatable."""
    hashable = [
        qcol(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()
    ]
    return F.xxhash64(*hashable) if hashable else F.lit(0)


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str | Column]) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest by ``order_cols``
    (compared in order, NULL below any value). Rows with a NULL key are left out.
    Rows tied on every ordering column are interchangeable; one is returned.
    """
    row, order = fresh_names(["_row", "_order"], df.columns)
    picked = (
        df.where(qcol(key).isNotNull())
        .groupBy(qcol(key).alias(row + "_k"))
        .agg(
            F.max_by(
                F.struct(*[qcol(c) for c in df.columns]), ordering([*order_cols, tie_breaker(df)])
            ).alias(row)
        )
    )
    return picked.select(*[F.col(row).getField(c).alias(c) for c in df.columns])


def keep_latest_rows(df: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Per non-NULL ``key``, the distinct rows carrying its greatest ``ts_col``
    (NULL lowest; several distinct rows tied on it are all kept). Rows with a
    NULL key are kept, each distinct row once.

    Plan: exact copies collapse first, grouped by the whole row (by a row digest
    when a column is a map) with partial aggregation; the per-key maximum is a
    narrow aggregate; the distinct rows are then semi-joined to it on (key,
    time), which spreads a hot key over its distinct times.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    d, mx = fresh_names(["_row_digest", "_max_ts"], df.columns)
    if any("map<" in t.simpleString() for t in types.values()):
        # Maps cannot be grouped on; compare rows through their framed digest.
        with_d = df.withColumn(d, digest_bin([(qcol(c), types[c]) for c in df.columns]))
        distinct_rows = with_d.dropDuplicates([key, d]).drop(d)
    else:
        distinct_rows = df.dropDuplicates()
    maxes = distinct_rows.where(qcol(key).isNotNull()).groupBy(qcol(key).alias("_mk")).agg(
        F.max(qcol(ts_col)).alias(mx)
    )
    keyed = distinct_rows.where(qcol(key).isNotNull()).join(
        maxes,
        on=(qcol(key) == F.col("_mk")) & qcol(ts_col).eqNullSafe(F.col(mx)),
        how="left_semi",
    )
    null_keyed = distinct_rows.where(qcol(key).isNull())
    return keyed.unionByName(null_keyed)
