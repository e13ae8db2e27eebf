"""Keeping the published result of a join up to date from the changes of its inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.names import fresh_names, qcol


def _counts(df: DataFrame, key: str, cols: Sequence[str], count: str) -> DataFrame:
    """Distinct rows of the key and ``cols`` with their number; rows without a key join nothing."""
    return df.where(qcol(key).isNotNull()).groupBy(*[qcol(c) for c in dict.fromkeys([key, *cols])]).agg(F.count("*").alias(count))


def _changes(prev: DataFrame, curr: DataFrame, key: str, cols: Sequence[str], count: str) -> DataFrame:
    """Rows whose number differs, with the difference: positive for rows added."""
    gone = _counts(prev, key, cols, count).withColumn(count, -F.col(count))
    both = gone.unionByName(_counts(curr, key, cols, count))
    return both.groupBy(*[qcol(c) for c in both.columns if c != count]).agg(F.sum(count).alias(count)).where(F.col(count) != 0)


def join_changes(
    left: tuple[DataFrame, DataFrame], right: tuple[DataFrame, DataFrame], key: str, left_cols: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """The rows to add to and remove from the join of two tables that have changed.

    ``left`` and ``right`` are (previous, current) pairs of tables, joined on an equal,
    non-NULL ``key``. The result has ``left_cols`` and ``right_cols``, which differ in
    name, then ``action`` (``add`` or ``remove``) and ``copies``, how many times. Repeated
    rows and keys multiply as in the join itself. A change in other columns gives no row.

    Changed left rows are joined to the current right table and the previous left table to
    changed right rows, with signed counts, so unchanged rows never meet unchanged rows.
    """
    a, b, other = fresh_names(["_left_n", "_right_n", "_key"], [key, *left_cols, *right_cols])

    def joined(lefts: DataFrame, rights: DataFrame) -> DataFrame:
        renamed = rights.select(qcol(key).alias(other), *[qcol(c) for c in right_cols if c != key], b)
        return lefts.join(renamed, qcol(key) == F.col(other)).select(*[qcol(c) for c in (*left_cols, *right_cols)], (F.col(a) * F.col(b)).alias(a))

    changed = joined(_changes(*left, key, left_cols, a), _counts(right[1], key, right_cols, b)).unionByName(
        joined(_counts(left[0], key, left_cols, a), _changes(*right, key, right_cols, b))
    )
    total = changed.groupBy(*[qcol(c) for c in (*left_cols, *right_cols)]).agg(F.sum(a).alias(a)).where(F.col(a) != 0)
    return total.select(*[qcol(c) for c in (*left_cols, *right_cols)], F.when(F.col(a) > 0, "add").otherwise("remove").alias("action"), F.abs(a).alias("copies"))
