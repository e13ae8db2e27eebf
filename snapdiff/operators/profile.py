"""What changed in each column of a new export, without matching rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.fingerprint import column_values, framed


def column_profile(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """One row per column of ``curr``, all of which ``prev`` must have.

    ``nulls_prev`` and ``nulls_curr`` count the rows where the column is NULL;
    ``distinct_prev`` and ``distinct_curr`` its distinct values; ``new_values`` and
    ``gone_values`` those that only one side holds. All counts are exact, and an empty
    side counts 0. Values are equal as in :func:`snapdiff.diff`.

    Each table is read once for all columns. A value's rows are added up in each task
    before they are shuffled, so a value that most rows share costs no more than others;
    long values travel as digests.
    """
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType)

    def values(df, before, after):
        tokens = [
            F.when(c.isNotNull(), framed(c, dt) if isinstance(dt, fixed) else F.md5(framed(c, dt)))
            for c, dt in column_values(df, curr.columns)
        ]
        return df.select(F.posexplode(F.array(*tokens)).alias("place", "value"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    uses = values(prev, 1, 0).unionByName(values(curr, 0, 1)).groupBy("place", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    missing, held, holds = F.col("value").isNull(), F.col("before") > 0, F.col("after") > 0
    profile = uses.groupBy("place").agg(
        F.sum(F.when(missing, F.col("before"))).alias("nulls_prev"),
        F.sum(F.when(missing, F.col("after"))).alias("nulls_curr"),
        F.count_if(~missing & held).alias("distinct_prev"),
        F.count_if(~missing & holds).alias("distinct_curr"),
        F.count_if(~missing & holds & ~held).alias("new_values"),
        F.count_if(~missing & held & ~holds).alias("gone_values"),
    )
    names = curr.sparkSession.createDataFrame(list(enumerate(curr.columns)), "place int, column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in profile.columns[1:]]
    return names.join(F.broadcast(profile), "place", "left").select("column_name", *counts)  # a row per column
