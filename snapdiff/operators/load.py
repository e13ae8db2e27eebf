"""Loading the batches of a change feed into a master table, with a tally per batch.

Batches are loaded in order, but nothing loops over them. A key's image in a batch replaces
the master's unless it is older, so the master before any batch holds the image that is
greatest by time and batch number among all earlier ones: a running maximum over at most one
narrow row per key and batch. These rows are stored once for all results. Whole rows are only
joined back for what is written, which moves each of them once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.fingerprint import column_values, digest_bin
from snapdiff.functions.names import fresh_names, qcol
from snapdiff.operators.diff import FLAG_COL, INSERT, UPDATE, stored


@dataclass(frozen=True)
class MasterLoad:
    """What a load leaves: the new ``master`` (with the batch each row came from), the
    inserted and updated images (``audit``), rows without a key (``rejected``), and one
    row of counts per batch (``tally``)."""

    master: DataFrame
    audit: DataFrame
    rejected: DataFrame
    tally: DataFrame


def load_batches(master: DataFrame, feed: DataFrame, key: str, ts_col: str, batch_col: str, columns: Sequence[str]) -> MasterLoad:
    """Load the batches of ``feed`` into ``master`` in the order of ``batch_col``.

    A key's image in a table or batch is its distinct rows with the greatest ``ts_col``
    (NULL lowest), compared in all ``columns``. An image is inserted if the master lacks the
    key, late if it is older than the master's, unchanged if both hold the same rows, else
    updated; inserted and updated ones replace the master's. The tally counts rows read,
    rows without a key, rows superseded within their batch, images of each kind and the
    keys in the master afterwards.

    ``master`` may be a plain snapshot or what an earlier load returned. The latter knows
    its batches, and those up to the last one are not loaded again, so repeating a load
    after a stop changes nothing.
    """
    batch, time, rows, mark, mark2, digest, before, flag = names = fresh_names(
        ["_batch", "_time", "_rows", "_mark", "_mark2", "_digest", "_before", "_flag"], [*feed.columns, *master.columns]
    )
    if batch_col in master.columns:
        done = master.agg(F.max(batch_col)).first()[0]
        feed = feed if done is None else feed.where(qcol(batch_col) > F.lit(done))
    seed_batch = qcol(batch_col) if batch_col in master.columns else F.lit(None)
    cols, image = [qcol(c) for c in columns], [qcol(key), F.col(batch), F.col(time)]

    def records(df: DataFrame, number: Column) -> DataFrame:
        return df.where(qcol(key).isNotNull()).select(*cols, number.cast("long").alias(batch), qcol(ts_col).alias(time))

    def images(df: DataFrame) -> DataFrame:
        """One row per key and batch; sums over distinct rows stand for their set."""
        digests = df.select(*image, digest_bin(column_values(df, columns)).alias(digest))
        distinct = digests.select(*image, F.xxhash64(digest).alias(mark), F.xxhash64(F.lit(1), digest).alias(mark2)).distinct()
        per_time = distinct.groupBy(*image).agg(F.count("*").alias(rows), F.bit_xor(mark).alias(mark), F.bit_xor(mark2).alias(mark2))
        last = per_time.groupBy(qcol(key), F.col(batch)).agg(F.max(F.struct(time, rows, mark, mark2)).alias(before))
        return last.select(qcol(key), batch, *[F.col(before)[n].alias(n) for n in (time, rows, mark, mark2)])

    old, new = records(master, seed_batch), records(feed, qcol(batch_col))
    earlier = Window.partitionBy(qcol(key)).orderBy(F.col(batch).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    seeded, loaded = images(old).withColumn(flag, F.lit(True)), images(new).withColumn(flag, F.lit(False))
    stated = seeded.unionByName(loaded).withColumn(before, F.max(F.struct(time, batch, rows, mark, mark2)).over(earlier))
    then = lambda name: F.col(before)[name]
    older = then(time).isNotNull() & (F.col(time).isNull() | (F.col(time) < then(time)))
    same = (F.col(rows) == then(rows)) & (F.col(mark) == then(mark)) & (F.col(mark2) == then(mark2))
    kind = F.when(F.col(before).isNull(), INSERT).when(older, "late").when(same, "unchanged").otherwise(UPDATE)
    stated = stored(stated.select(*image, rows, F.when(~F.col(flag), kind).alias(FLAG_COL)))
    labelled = stated.where(F.col(FLAG_COL).isNotNull())

    def whole(df: DataFrame, chosen: DataFrame, *extra: str) -> DataFrame:
        """The distinct rows of the chosen images. They are matched by a struct, in which NULLs
        are equal, and stay where the join put them while copies are dropped."""
        place, found = F.struct(*image), chosen.select(F.struct(*image).alias(names[6]), *extra)
        rows_of = df.withColumn(names[5], place).join(found, F.col(names[5]) == F.col(names[6]))
        return rows_of.groupBy(names[6], *cols, *extra).agg(F.first(batch).alias(batch_col)).select(*cols, batch_col, *extra)

    # An unchanged image stays under the batch that brought it.
    kept = stated.where(F.col(FLAG_COL).isNull() | F.col(FLAG_COL).isin(INSERT, UPDATE))
    final = kept.groupBy(qcol(key)).agg(F.max(F.struct(time, batch)).alias(before)).select(qcol(key), then(batch).alias(batch), then(time).alias(time))

    per_batch = feed.groupBy(qcol(batch_col).alias(batch)).agg(F.count("*").alias("rows_read"), F.count_if(qcol(key).isNull()).alias("null_keys"))
    count = lambda what: F.count_if(F.col(FLAG_COL) == what)
    per_kind = labelled.groupBy(batch).agg(
        F.sum(rows).alias(rows), count(INSERT).alias("inserted"), count(UPDATE).alias("updated"), count("unchanged").alias("unchanged"), count("late").alias("late")
    )
    known = old.agg(F.count_distinct(qcol(key)).alias(before))
    so_far = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)  # over one row per batch
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    tally = per_batch.join(per_kind, batch, "left").join(F.broadcast(known)).select(
        F.col(batch).alias(batch_col), "rows_read", "null_keys", (F.col("rows_read") - F.col("null_keys") - zero(rows)).alias("superseded"),
        *[zero(c).alias(c) for c in ("inserted", "updated", "unchanged", "late")],
        (F.col(before) + F.sum(zero("inserted")).over(so_far)).alias("master_size"),
    )
    return MasterLoad(
        whole(old.unionByName(new), final), whole(new, labelled.where(F.col(FLAG_COL).isin(INSERT, UPDATE)), FLAG_COL), feed.where(qcol(key).isNull()), tally
    )
