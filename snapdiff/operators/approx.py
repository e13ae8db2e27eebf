"""Figures for planning a comparison: distinct keys, change rate, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.names import qcol
from snapdiff.operators.diff import NO_CHANGE, UPDATE, FLAG_COL, diff

# Relative standard deviation of the HyperLogLog++ sketches (2% is four of them).
DEFAULT_RSD = 0.005


def approx_distinct(df: DataFrame, col: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row, ``approx_keys``: HyperLogLog++ estimate of distinct non-NULL
    values of ``col``. Sketches merge map-side, so one pass reads only ``col``."""
    return df.agg(F.approx_count_distinct(qcol(col), rsd=rsd).cast("double").alias("approx_keys"))


def update_share(prev: DataFrame, curr: DataFrame, key_cols) -> DataFrame:
    """One row, ``update_share``: U / (U + NC) of the comparison, NULL without any match.

    All keys take part, since a sample of keys can miss the few that hold most rows.
    Pairs are counted, not formed, and only keys and digests are shuffled.
    """
    cs = diff(prev, curr, key_cols)
    pairs = lambda flag: F.coalesce(F.sum(F.when(F.col(FLAG_COL) == flag, F.col(cs.weight_col))), F.lit(0)).cast("double")
    sums = cs.weighted.agg(pairs(UPDATE).alias("_u"), pairs(NO_CHANGE).alias("_nc"))
    return sums.select(F.when(F.expr("_u + _nc > 0"), F.expr("_u / (_u + _nc)")).alias("update_share"))


def hot_keys(df: DataFrame, key: str, *, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows: ``key`` and ``share``
    (rows with the key / all rows, NULL keys and repeats included).

    Every row is counted, and each task combines its own counts before the shuffle.
    The output has at most 1 / ``min_share`` rows, so it is safe to broadcast.
    """
    counts = df.groupBy(qcol(key)).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.where(qcol(key).isNotNull()).join(F.broadcast(total), F.col("_n") >= F.col("_total") * min_share)
        .select(qcol(key), (F.col("_n") / F.col("_total")).alias("share"))
    )
