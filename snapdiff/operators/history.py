"""Versioned (type-2) history of each key, built from a change feed or from full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.names import fresh_names, qcol
from snapdiff.operators.latest import ordering, tie_breaker

# Width of the time buckets that split one key's history across tasks.
DEFAULT_BUCKET_SECONDS = 86_400


def scd2_versions(
    feed: DataFrame,
    key: str,
    ts_col: str,
    tiebreak_cols: Sequence[str],
    keep_cols: Sequence[str],
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One version per (key, ``ts_col``): ``keep_cols`` plus ``valid_from``,
    ``valid_to`` (the key's next version time, NULL for the last) and
    ``is_current``.

    Rows with a NULL key or time are ignored. Several rows with the same key
    and time collapse to the one greatest by ``tiebreak_cols``. A late row
    takes its place by time and splits the interval it falls in.

    The successor of each version is found from keys and times alone, in two levels, so
    that no task has to hold a whole key: first within (key, time bucket), then, for the
    last time of a bucket, the first one of the key's next non-empty bucket. The rows
    themselves are shuffled once.
    """
    row, k, t, bucket, nxt = fresh_names(["_row", "_key", "_time", "_bucket", "_next"], feed.columns)
    dated = feed.where(qcol(key).isNotNull() & qcol(ts_col).isNotNull())
    at = [qcol(key).alias(k), qcol(ts_col).alias(t)]
    newest = ordering([*tiebreak_cols, tie_breaker(feed.select(*[qcol(c) for c in keep_cols]))])
    versions = dated.groupBy(*at).agg(F.max_by(F.struct(*[qcol(c) for c in keep_cols]), newest).alias(row))

    width = F.lit(bucket_seconds * 1_000_000)
    times = dated.select(*at).distinct().withColumn(bucket, F.floor(F.unix_micros(t) / width).cast("long"))
    times = times.withColumn(nxt, F.lead(t).over(Window.partitionBy(k, bucket).orderBy(t)))
    firsts = times.groupBy(k, bucket).agg(F.min(t).alias("_first"))
    firsts = firsts.select(k, bucket, F.lead("_first").over(Window.partitionBy(k).orderBy(bucket)).alias("_later"))
    ends = times.join(firsts, [k, bucket]).select(k, t, F.coalesce(nxt, "_later").alias(nxt))
    return versions.join(ends, [k, t]).select(
        *[F.col(row).getField(c).alias(c) for c in keep_cols],
        F.col(t).alias("valid_from"),
        F.col(nxt).alias("valid_to"),
        F.col(nxt).isNull().alias("is_current"),
    )


def dimension_from_snapshots(prev: DataFrame, curr: DataFrame, key: str, ts_col: str, prev_date: str, curr_date: str) -> DataFrame:
    """Versions of each key from two full snapshots taken on ``prev_date`` and ``curr_date``.

    Each snapshot is reduced to the distinct rows with a key's greatest ``ts_col``; rows
    without a key are left out. A row is valid from the first snapshot that holds it. It is
    open (``valid_to`` NULL) if the current one does, else closed on ``curr_date`` with
    ``end_reason`` ``changed``, or ``left`` if the key is gone. So the open rows are exactly
    the reduced current snapshot. Columns are those of ``curr``, then these three.
    """
    was, now, place, last, own = fresh_names(["_was", "_now", "_place", "_last", "_own"], curr.columns)
    rows = lambda df, old: df.where(qcol(key).isNotNull()).select(*[qcol(c) for c in curr.columns], F.lit(old).alias(was), F.lit(not old).alias(now))
    both = rows(prev, True).unionByName(rows(curr, False))
    at = lambda time: F.struct(qcol(key).alias("key"), time.alias("time"))  # NULL times are equal within a struct
    # Each key's last time in either snapshot, found from keys and times alone.
    lasts = both.groupBy(qcol(key)).agg(
        *[F.struct(F.max(F.when(F.col(c), qcol(ts_col))).alias("time"), F.bool_or(c).alias("held")).alias(c) for c in (was, now)]
    )
    lasts = lasts.select(
        F.explode(F.array_distinct(F.array(at(F.col(was)["time"]), at(F.col(now)["time"])))).alias(last), F.col(now)["held"].alias(own), was, now
    ).select(last, own, *[F.col(last)["time"].eqNullSafe(F.col(c)["time"]).alias(f"{last}{c}") for c in (was, now)])
    # Rows move once, to their key and time, and are grouped where the join put them.
    newest = both.withColumn(place, at(qcol(ts_col))).join(lasts, F.col(place) == F.col(last)).where(
        (F.col(was) & F.col(last + was)) | (F.col(now) & F.col(last + now))
    )
    versions = newest.groupBy(last, *[qcol(c) for c in curr.columns]).agg(*[F.bool_or(c).alias(c) for c in (was, now, own)])
    closed = ~F.col(now)
    return versions.select(
        *[qcol(c) for c in curr.columns],
        F.when(F.col(was), F.lit(prev_date)).otherwise(F.lit(curr_date)).cast("date").alias("valid_from"),
        F.when(closed, F.lit(curr_date)).cast("date").alias("valid_to"),
        F.when(closed & ~F.col(own), F.lit("left")).when(closed, F.lit("changed")).alias("end_reason"),
    )
