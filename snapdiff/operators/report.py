"""Small reports around a comparison: input sizes, the audit table, key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.names import as_key_list, qcol


def row_counts(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """``side`` (prev, curr) and ``row_count``: every row counted, repeats and
    NULL keys included. Both counts run as one job."""
    return prev.agg(F.lit("prev").alias("side"), F.count(F.lit(1)).alias("row_count")).unionByName(
        curr.agg(F.lit("curr").alias("side"), F.count(F.lit(1)).alias("row_count"))
    )


def audit_table(*outputs: DataFrame) -> DataFrame:
    """Union by name of separately computed outputs (inserts, updates,
    unchanged, ...), keeping duplicates. A :class:`ChangeSet` already offers
    the same rows as ``audit`` from one join."""
    if not outputs:
        raise ValueError("audit_table needs at least one DataFrame")
    out = outputs[0]
    for df in outputs[1:]:
        out = out.unionByName(df)
    return out


def ordered(audit: DataFrame, key_cols: str | Sequence[str], limit: int | None = None) -> DataFrame:
    """The audit in ascending key order, NULL keys first. With ``limit`` this
    is a top-k: each task keeps its first ``limit`` rows and one small merge
    picks the result, so the audit is never sorted as a whole."""
    keys = as_key_list(key_cols)
    out = audit.orderBy(*[qcol(k).asc_nulls_first() for k in keys])
    return out.limit(limit) if limit is not None else out
