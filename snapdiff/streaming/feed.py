"""Structured Streaming jobs over an incremental change feed.

* :func:`label_feed` labels each feed row against a fixed previous snapshot as
  it arrives: a stream-static left join, so no state is kept between
  micro-batches and the previous snapshot is reduced to its digest index once.
* :func:`keep_first_copies` keeps the first copy of every distinct record, and
  :func:`upsert_latest` the newest row of every key, both as a table in the state store
  that :func:`read_state` reads; a restart neither loses nor reapplies a batch.
* :func:`first_copies` passes first copies on as a stream and can forget old records.
* :func:`count_changes_by_day` counts labelled rows per day and flag, and sets late
  rows apart.

Every sink is exactly-once through the query's checkpoint: the file sink keeps
a commit log, and ``foreachBatch`` sinks write each attempt at a micro-batch apart
and tell readers which one counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from snapdiff.functions.fingerprint import digest_bin, digest_hex
from snapdiff.functions.names import fresh_name, qcol
from snapdiff.operators.diff import FLAG_COL, diff
from snapdiff.operators.latest import tie_breaker


def label_feed(
    feed: DataFrame,
    prev: DataFrame,
    key_cols,
    *,
    carry: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Each feed row labelled I/U/NC against ``prev`` (the rules of
    :func:`snapdiff.diff`), ``carry`` columns passed through, ``drop`` columns
    removed. On a stream, ``load_timestamp`` is each micro-batch's time."""
    curr = feed.drop(*drop)
    return diff(prev, curr, key_cols, carry=list(carry)).audit


def labelled_weights(feed: DataFrame, prev: DataFrame, key_cols, *, carry=(), drop=()):
    """Like :func:`label_feed` but one row per (feed row, previous digest
    group) with a multiplicity column, for aggregations. Returns (frame, weight)."""
    cs = diff(prev, feed.drop(*drop), key_cols, carry=list(carry))
    return cs.weighted, cs.weight_col


def write_append(
    df: DataFrame, path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to Parquet files at ``path``; the file sink's commit
    log in ``checkpoint`` makes a restarted query neither lose nor repeat rows."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ redeliveries


def first_copies(
    feed: DataFrame,
    record_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    expire_after_seconds: int | None = None,
    arrival_col: str | None = None,
    arrival_delay: str = "1 day",
) -> DataFrame:
    """Pass each distinct record (equal in ``record_cols``, NULLs equal) once:
    the copy with the smallest ``order_cols`` among those of the micro-batch
    in which it first appears. Copies in later micro-batches are dropped.

    Records are keyed by the SHA-256 of their framed values, so the state store
    holds one small entry per distinct record. Choosing among copies of one
    micro-batch is the only work done in Python, per group of copies.

    By default a record is remembered for ever. With ``expire_after_seconds``
    and an arrival-time column, the stream gets a watermark on that column
    (rows more than ``arrival_delay`` behind the newest arrival are dropped as
    late) and a record is forgotten once the watermark passes its first
    arrival plus the expiry, which bounds the state by the feed's recent volume;
    a copy arriving after that passes again.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    dk = fresh_name("_record_digest", feed.columns)
    keyed = feed.withColumn(dk, digest_hex([(qcol(c), types[c]) for c in record_cols]))
    out_cols = list(feed.columns)
    order = list(order_cols)
    # pandas takes NaN for NULL, so numbers that can be NaN travel as text.
    real = [c for c in out_cols if isinstance(types[c], T.FractionalType) and c not in order]
    keyed = keyed.withColumns({c: qcol(c).cast("string") for c in real})
    out_schema = keyed.drop(dk).schema
    expiring = expire_after_seconds is not None
    if expiring:
        if arrival_col is None:
            raise ValueError("expire_after_seconds needs arrival_col")
        keyed = keyed.withWatermark(arrival_col, arrival_delay)

    ttl_ms = (expire_after_seconds or 0) * 1000

    def pick_first(key, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists and not (expiring and state.get[0] + ttl_ms <= state.getCurrentWatermarkMs()):
            for _ in pdfs:
                pass
            return
        pdf = pd.concat([p for p in pdfs if len(p)], ignore_index=True)
        if pdf.empty:
            return
        first = pdf.sort_values(order, kind="stable", na_position="last").head(1)
        arrived_ms = int(pd.Timestamp(first[arrival_col].iloc[0]).timestamp() * 1000) if expiring else 0
        state.update((arrived_ms,))
        if expiring:
            state.setTimeoutTimestamp(arrived_ms + ttl_ms)
        yield first[out_cols]

    timeout = GroupStateTimeout.EventTimeTimeout if expiring else GroupStateTimeout.NoTimeout
    return keyed.groupBy(dk).applyInPandasWithState(
        pick_first, out_schema, "first_arrival_ms long", "append", timeout
    ).withColumns({c: qcol(c).cast(types[c]) for c in real})


# ------------------------------------------------------------- state tables


def _keep_per_key(rows: DataFrame, keys: Sequence[Column], chosen: Column, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep the ``chosen`` aggregate of each key in the state store, for :func:`read_state`."""
    writer = rows.groupBy(*keys).agg(chosen).writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows that :func:`upsert_latest` or :func:`keep_first_copies` holds after its last finished micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    row = state.schema["value"].dataType.names[0]  # the aggregate keeps the row first, then what orders it
    return state.select(F.col("value").getField(row).alias("row")).select("row.*")


def _has_finished_a_batch(spark: SparkSession, checkpoint: str) -> bool:
    try:
        spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() == "STDS_COMMITTED_BATCH_UNAVAILABLE":
            return False
        raise
    return True


def keep_first_copies(feed: DataFrame, record_cols: Sequence[str], order_cols: Sequence[str], checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep each distinct record (equal in ``record_cols``, NULLs equal) once, as :func:`read_state` returns it.

    Of all its copies, in whatever micro-batch they come, the one with the smallest
    ``order_cols`` stays (NULL after any value). Each micro-batch only touches the records it holds.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    order = F.struct(*[part for c in order_cols for part in (qcol(c).isNull(), qcol(c))])
    first = F.min_by(F.struct(*[qcol(c) for c in feed.columns]), order)
    return _keep_per_key(feed, [digest_bin([(qcol(c), types[c]) for c in record_cols]).alias("record")], first, checkpoint, available_now)


def upsert_latest(
    feed: DataFrame,
    seed: DataFrame,
    key: str,
    ts_col: str,
    batch_col: str,
    ingest_col: str,
    columns: Sequence[str],
    seed_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the newest ``columns`` row per non-NULL ``key``, as :func:`read_state` returns it.

    Rows are ordered by time (NULL lowest), feed over seed, batch and ingest time; a late
    row older than the stored one changes nothing, and of rows tied on all of these the
    choice is repeatable. The table lives in the state store, so a micro-batch touches
    only the keys it holds, and a restart goes on from the last finished one.

    The seed's rows are written to ``seed_path`` as they are and enter with the first
    micro-batch, which keeps the newest per key as it does for the feed. Until one has finished, every start writes the seed again, as the last
    attempt may have been cut short; rows that come twice change nothing.
    """
    spark = feed.sparkSession

    def ordered(df: DataFrame, source: int, batch: Column, ingest: Column) -> DataFrame:
        rows = df.where(qcol(key).isNotNull())
        order = F.struct(
            qcol(ts_col).cast("timestamp").alias("time"), F.lit(source).alias("source"), batch.cast("long").alias("batch"),
            ingest.cast("timestamp").alias("ingest"), tie_breaker(df.select(*[qcol(c) for c in columns])).cast("long").alias("tie"),
        )
        return rows.select(F.struct(*[qcol(c) for c in columns]).alias("row"), order.alias("order"))

    seeded = ordered(seed, 0, F.lit(None), F.lit(None))
    if not _has_finished_a_batch(spark, checkpoint):
        seeded.write.mode("append").parquet(seed_path)
    rows = ordered(feed, 1, qcol(batch_col), qcol(ingest_col)).unionByName(spark.readStream.schema(seeded.schema).parquet(seed_path))
    return _keep_per_key(rows, [F.col("row").getField(key).alias("key")], F.max_by("row", "order"), checkpoint, available_now)


# -------------------------------------------------------------- monitoring

WINDOW_START = "window_start"
ROW_COUNT = "row_count"
BATCH_ID = "batch_id"
_MICRO_BATCH = "micro_batch"


def count_changes_by_day(
    weighted: DataFrame,
    weight_col: str,
    ts_col: str,
    root: str,
    checkpoint: str,
    *,
    batch_col: str | None = None,
    delay_hours: int = 72,
    available_now: bool = True,
) -> StreamingQuery:
    """Count a stream's labelled rows per UTC day of ``ts_col`` and flag, and its late rows.

    A row is late when its time is more than ``delay_hours`` before the greatest time of all
    earlier batches, to the microsecond. Rows without a time are not counted. A batch is a
    micro-batch, or all rows of one number in ``batch_col``; then a micro-batch may hold many
    batches, as long as they arrive in order. Each micro-batch adds a few sums to the table at
    ``root`` and then its batches' greatest times to the table's log; a replayed micro-batch
    does so again, and readers take one of its attempts.
    Read the results with :func:`read_daily_counts` and :func:`read_late_rows`.
    """
    base = root.rstrip("/")

    def write_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        session, attempt = micro_batch.sparkSession, uuid.uuid4().hex
        own = {_MICRO_BATCH: F.lit(micro_batch_id).cast("long"), "attempt": F.lit(attempt)}
        number = F.lit(micro_batch_id) if batch_col is None else qcol(batch_col)
        rows = micro_batch.select(number.cast("long").alias("number"), qcol(ts_col).alias("time"), FLAG_COL, F.col(weight_col).alias("weight"))
        rows = rows.persist()  # labelled once, read for the greatest times and for the sums
        try:
            times = rows.groupBy("number").agg(F.max("time").alias("greatest"))
            known = times
            if micro_batch_id > 0:
                known = times.unionByName(session.read.parquet(f"{base}/log").where(F.col(_MICRO_BATCH) < micro_batch_id).select(*times.columns))
            earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # over one row per batch
            limits = known.groupBy("number").agg(F.max("greatest").alias("greatest")).select(
                F.col("number").alias("of"),
                (F.col("number") if batch_col is None else F.count("*").over(earlier)).alias(BATCH_ID),
                (F.unix_micros(F.max("greatest").over(earlier)) - delay_hours * 3_600_000_000).alias("limit"),
            )
            late = F.coalesce(F.unix_micros("time") < F.col("limit"), F.lit(False))
            dated = rows.where(F.col("time").isNotNull()).join(F.broadcast(limits), F.col("number").eqNullSafe(F.col("of")))
            sums = dated.groupBy(BATCH_ID, F.window("time", "1 day")["start"].alias(WINDOW_START), FLAG_COL, late.alias("late")).agg(
                F.sum("weight").cast("long").alias(ROW_COUNT)
            )
            sums.withColumns(own).write.mode("append").parquet(f"{base}/sums")
            times.withColumns(own).coalesce(1).write.mode("append").parquet(f"{base}/log")
        finally:
            rows.unpersist()

    # foreachBatch computes every column it is given, so others are left out before.
    needed = dict.fromkeys([ts_col, FLAG_COL, weight_col, batch_col or ts_col])
    writer = weighted.select(*map(qcol, needed)).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _daily_sums(spark: SparkSession, root: str) -> DataFrame:
    """The sums of one finished attempt of each micro-batch."""
    base = root.rstrip("/")
    attempts = spark.read.parquet(f"{base}/log").groupBy(_MICRO_BATCH).agg(F.max("attempt").alias("attempt"))
    return spark.read.parquet(f"{base}/sums").join(attempts, [_MICRO_BATCH, "attempt"], "left_semi")


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in time per UTC day (``window_start``) and flag, each once."""
    return _daily_sums(spark, root).where("not late").groupBy(WINDOW_START, FLAG_COL).agg(F.sum(ROW_COUNT).alias(ROW_COUNT))


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each batch, counted from 0, were late (``batch_id``, ``dropped_rows``)."""
    return _daily_sums(spark, root).groupBy(BATCH_ID).agg(F.sum(F.when(F.col("late"), F.col(ROW_COUNT)).otherwise(0)).alias("dropped_rows"))
