"""Totals of a table's state on each day of a period, from the changes that led to it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.names import qcol
from snapdiff.operators.latest import ordering


def totals_by_day(changes: DataFrame, key: str, ts_col: str, order_cols: Sequence[str], groups: Sequence[str], amount: str, first: date, last: date) -> DataFrame:
    """How many keys are in each group at the end of each UTC day, and the sum of their ``amount``.

    ``changes`` holds states of keys from ``ts_col`` on. A key's state on a day is its
    row with the greatest ``ts_col`` before the day's end, then the greatest
    ``order_cols`` (NULL lowest); it lasts until the next one, so a late row counts from
    the day it took effect. Rows without a key or time are ignored. Returns ``day``, the
    ``groups``, ``keys`` and ``total``, for groups that some key is in.

    Rows are reduced to one per key and day in each task before they are shuffled, which
    leaves a key no more rows than the period has days, however often it changed.
    """
    day = F.date_add(F.lit(date(1970, 1, 1)), F.expr(f"int(unix_micros(`{ts_col.replace('`', '``')}`) div 86400000000)"))
    start, end = F.lit(first), F.lit(last)
    state = F.struct(*[qcol(c).alias(f"g{i}") for i, c in enumerate(groups)], qcol(amount).alias("amount"))
    daily = (
        changes.where(qcol(key).isNotNull() & qcol(ts_col).isNotNull())
        .select(qcol(key).alias("key"), F.greatest(day, start).alias("day"), state.alias("state"), ordering([ts_col, *order_cols]).alias("order"))
        .where(F.col("day") <= end)
        .groupBy("key", "day").agg(F.max_by("state", "order").alias("state"))
    )
    until = F.lead("day", 1, None).over(Window.partitionBy("key").orderBy("day"))
    spans = daily.withColumn("until", F.coalesce(until, F.date_add(end, 1)))
    # Keys that share a group and span are added up before their days are listed.
    grouped = [f"g{i}" for i in range(len(groups))]
    summed = spans.select("day", "until", "state.*").groupBy("day", "until", *grouped).agg(F.count("*").alias("keys"), F.sum("amount").alias("total"))
    listed = summed.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), *grouped, "keys", "total")
    totals = listed.groupBy("day", *grouped).agg(F.sum("keys").alias("keys"), F.sum("total").alias("total"))
    return totals.select("day", *[F.col(g).alias(c) for g, c in zip(grouped, groups, strict=True)], "keys", "total")
