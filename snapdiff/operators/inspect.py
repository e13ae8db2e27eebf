"""Reports about a comparison: counts, changed columns, key quality, schema drift.

All of them work on keys plus compact digests or compare tokens, so the wide
payload of the previous table never crosses a shuffle, and they aggregate with
multiplicities instead of materialising m x n pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.fingerprint import FRAMED, compare_token, digest_bin, framed
from snapdiff.functions.names import fresh_names, qcol
from snapdiff.operators.diff import (
    DELETE,
    FLAG_COL,
    INSERT,
    NO_CHANGE,
    UPDATE,
    diff,
    current_key,
    match_key,
    payload_columns,
    payload_values,
    same_type,
    repeat_rows,
    validate_inputs,
)


def change_counts(prev: DataFrame, curr: DataFrame, key_cols, *, with_deletes: bool = True) -> DataFrame:
    """Rows per flag (``cdc_flag``, ``row_count``), always one row per flag.

    ``I``/``U``/``NC`` count the labelled rows of :func:`diff` (m x n on repeated
    keys); ``D`` counts previous rows without a current partner, NULL keys
    included. The multiplicities are summed, never expanded.
    """
    cs = diff(prev, curr, key_cols)
    counts = cs.weighted.groupBy(FLAG_COL).agg(F.sum(cs.weight_col).alias("row_count"))
    flags = [INSERT, UPDATE, NO_CHANGE]
    if with_deletes:
        keys = cs.keys
        pks = fresh_names([f"_pk{i}" for i in range(len(keys))], list(prev.columns) + list(curr.columns))
        curr_keys = curr.select(*[current_key(prev, curr, k).alias(p) for k, p in zip(keys, pks)]).distinct()
        cond = reduce(lambda a, b: a & b, [match_key(prev, curr, k) == F.col(p) for k, p in zip(keys, pks)])
        gone = (
            prev.select(*[qcol(k) for k in keys])
            .join(curr_keys, on=cond, how="left_anti")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(DELETE).alias(FLAG_COL), "row_count")
        )
        counts = counts.unionByName(gone)
        flags.append(DELETE)
    spark = prev.sparkSession
    # Both sides hold at most one row per flag, so broadcasting is bounded.
    all_flags = spark.createDataFrame([(f,) for f in flags], f"{FLAG_COL} string")
    return F.broadcast(all_flags).join(F.broadcast(counts), on=FLAG_COL, how="left").select(
        FLAG_COL, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def _token_pairs(prev: DataFrame, curr: DataFrame, key_cols, extra_prev=(), extra_curr=()):
    """Joined (current row, previous digest group) pairs carrying per-column
    change flags, restricted to updates, with the group's multiplicity."""
    keys = validate_inputs(prev, curr, key_cols)
    payload = payload_columns(curr, keys)
    pt = {f.name: f.dataType for f in prev.schema.fields}
    ct = {f.name: f.dataType for f in curr.schema.fields}
    taken = list(prev.columns) + list(curr.columns)
    n = len(payload)
    names = fresh_names(
        ["_pd", "_cd", "_pn"] + [f"_pk{i}" for i in range(len(keys))] + [f"_pt{i}" for i in range(n)]
        + [f"_ct{i}" for i in range(n)] + [f"_px{i}" for i in range(len(extra_prev))],
        taken,
    )
    pd_, cd, pn = names[:3]
    pks = names[3:3 + len(keys)]
    pts = names[3 + len(keys):3 + len(keys) + n]
    cts = names[3 + len(keys) + n:3 + len(keys) + 2 * n]
    pxs = names[3 + len(keys) + 2 * n:]

    def side_token(c, types):
        if same_type(pt[c], ct[c]):
            return compare_token(qcol(c), types[c])
        return compare_token(qcol(c).cast("string"), T.StringType())

    pvals, cvals = payload_values(prev, curr, payload)

    not_null = reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in pks])
    index = (
        prev.select(
            *[match_key(prev, curr, k).alias(p) for k, p in zip(keys, pks)],
            digest_bin(pvals, FRAMED).alias(pd_),
            *[side_token(c, pt).alias(t) for c, t in zip(payload, pts)],
            *[e.alias(x) for e, x in zip(extra_prev, pxs)],
        )
        .where(not_null)
        .groupBy(*pks, pd_)
        .agg(
            F.count(F.lit(1)).alias(pn),
            *[F.first(t).alias(t) for t in pts],
            *[F.first(x).alias(x) for x in pxs],
        )
    )
    curr_t = curr.select(
        *[qcol(k) for k in keys],
        digest_bin(cvals, FRAMED).alias(cd),
        *[side_token(c, ct).alias(t) for c, t in zip(payload, cts)],
        *[e for e in extra_curr],
    )
    cond = reduce(lambda a, b: a & b, [current_key(prev, curr, k) == F.col(p) for k, p in zip(keys, pks)])
    pairs = curr_t.join(index, on=cond, how="inner").where(F.col(cd) != F.col(pd_))
    changed = {c: ~F.col(a).eqNullSafe(F.col(b)) for c, a, b in zip(payload, pts, cts)}
    return pairs, keys, payload, changed, pn, pxs


def changed_columns(
    prev: DataFrame,
    curr: DataFrame,
    key_cols,
    *,
    order_col: str | None = None,
) -> DataFrame:
    """One row per updated (current, previous) pair: the keys and
    ``changed_columns``, the payload columns that differ, in current order.
    With ``order_col`` (for example ``updated_at``), ``prev_<order_col>`` and
    ``curr_<order_col>`` show both rows' values."""
    extra_prev = [qcol(order_col)] if order_col else []
    extra_curr = [qcol(order_col).alias(f"curr_{order_col}")] if order_col else []
    pairs, keys, payload, changed, pn, pxs = _token_pairs(prev, curr, key_cols, extra_prev, extra_curr)
    names = F.filter(
        F.array(*[F.when(changed[c], F.lit(c)) for c in payload]), lambda x: x.isNotNull()
    )
    cols = [qcol(k) for k in keys] + [names.alias("changed_columns")]
    if order_col:
        cols += [F.col(pxs[0]).alias(f"prev_{order_col}"), F.col(f"curr_{order_col}")]
    return repeat_rows(pairs.select(*cols, F.col(pn)), pn)


def column_change_counts(prev: DataFrame, curr: DataFrame, key_cols) -> DataFrame:
    """One row per payload column: ``column_name`` and ``changed_rows``, the
    number of updated pairs in which that column differs (0 if never).

    No pair is formed. A key's m previous and n current rows make m x n pairs, and a value
    that i and j of them hold makes i x j of these equal; what is left differs. Rows of one
    key, column and value are added up in each task before they are shuffled. A task holds
    a sum for every value of its rows, so the rows are first dealt out in parts of bounded
    size, those of one key together where they fit.
    """
    keys = validate_inputs(prev, curr, key_cols)
    payload = payload_columns(curr, keys)
    pvals, cvals = payload_values(prev, curr, payload)
    pks = fresh_names([f"_pk{i}" for i in range(len(keys))], list(prev.columns) + list(curr.columns))
    has_key = reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in pks])
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType)
    token = lambda c, dt: framed(c, dt).cast("binary") if isinstance(dt, fixed) else F.unhex(F.md5(framed(c, dt)))

    def counted(df, key, values, before, after):
        tokens = F.array(*[token(c, dt) for c, dt in values]) if values else F.array().cast("array<binary>")
        return df.select(*[key(prev, curr, k).alias(p) for k, p in zip(keys, pks)], tokens.alias("tokens"), F.lit(before).alias("before"), F.lit(after).alias("after")).where(has_key)

    both = counted(prev, match_key, pvals, 1, 0).unionByName(counted(curr, current_key, cvals, 0, 1))
    pairs = F.coalesce(F.sum(F.col("before") * F.col("after")), F.lit(0))
    sums = [F.sum("before").alias("before"), F.sum("after").alias("after")]
    # Keys are grouped as a struct, which leaves the sums a shuffle of their own: the parts
    # before it may then split a key that has too many rows for one.
    dealt = both.hint("rebalance", *pks).select(F.struct(*pks).alias("key"), "before", "after", F.posexplode("tokens").alias("place", "token"))
    equal = dealt.groupBy("key", "place", "token").agg(*sums).groupBy("place").agg(pairs.alias("equal"))
    total = both.groupBy(*pks).agg(*sums).agg(pairs.alias("total"))
    names = prev.sparkSession.createDataFrame(list(enumerate(payload)), "place int, column_name string")
    # One row of sums for each column, and one for all.
    return names.join(F.broadcast(equal), "place", "left").join(F.broadcast(total)).select(
        "column_name", (F.col("total") - F.coalesce("equal", F.lit(0))).cast("long").alias("changed_rows")
    )


def key_audit(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """NULL and repeated keys of one table: ``table_name``, the key,
    ``row_count`` and ``distinct_rows`` (distinct whole rows, NULLs equal).

    Rows reduce to distinct whole rows with partial aggregation first, so a
    key that holds a large share of the table is counted map-side.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if any("map<" in t.simpleString() for t in types.values()):
        # Maps cannot be grouped on; group by a framed digest of the row.
        d = fresh_names(["_row_digest"], df.columns)[0]
        per_row = df.select(qcol(key), digest_bin([(qcol(c), types[c]) for c in df.columns]).alias(d))
        per_digest = per_row.groupBy(qcol(key), F.col(d)).agg(F.count(F.lit(1)).alias("_n"))
    else:
        per_digest = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_digest.groupBy(key).agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_key.where(qcol(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"), qcol(key), "row_count", "distinct_rows"
    )


_SCHEMA_DRIFT = (
    "column_name string, prev_type string, curr_type string, curr_position int, status string"
)


def schema_drift(spark: SparkSession, prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Column-by-column comparison of two schemas (names compared exactly).

    ``status`` is ``same``, ``type_changed``, ``only_prev`` or ``only_curr``.
    Only table metadata is read.
    """
    pt = {f.name: f.dataType.simpleString() for f in prev.schema.fields}
    rows = []
    for pos, f in enumerate(curr.schema.fields, start=1):
        ctype = f.dataType.simpleString()
        if f.name in pt:
            status = "same" if pt[f.name] == ctype else "type_changed"
            rows.append((f.name, pt[f.name], ctype, pos, status))
        else:
            rows.append((f.name, None, ctype, pos, "only_curr"))
    curr_names = set(curr.columns)
    for f in prev.schema.fields:
        if f.name not in curr_names:
            rows.append((f.name, pt[f.name], None, None, "only_prev"))
    return spark.createDataFrame(rows, _SCHEMA_DRIFT)


def legacy_digest_misses(prev: DataFrame, curr: DataFrame, key_cols) -> DataFrame:
    """Pairs whose payload differs although the legacy ``|``-joined digest is
    equal: the updates an older job storing that digest silently missed.

    Output: the keys, then ``prev_<col>`` and ``curr_<col>`` for each payload
    column. Both digests are computed on each side; only pairs whose legacy
    digests agree while the framed ones do not carry their payload onward.
    """
    keys = validate_inputs(prev, curr, key_cols)
    payload = payload_columns(curr, keys)
    pt = {f.name: f.dataType for f in prev.schema.fields}
    ct = {f.name: f.dataType for f in curr.schema.fields}
    pvals, cvals = payload_values(prev, curr, payload)
    pks = fresh_names([f"_pk{i}" for i in range(len(keys))], list(prev.columns) + list(curr.columns))
    p_alias = {c: f"prev_{c}" for c in payload}
    prev_side = prev.select(
        *[match_key(prev, curr, k).alias(p) for k, p in zip(keys, pks)],
        digest_bin([(qcol(c), pt[c]) for c in payload], "delimited").alias("_p_legacy"),
        digest_bin(pvals).alias("_p_framed"),
        *[qcol(c).alias(p_alias[c]) for c in payload],
    )
    curr_side = curr.select(
        *[qcol(k) for k in keys],
        digest_bin([(qcol(c), ct[c]) for c in payload], "delimited").alias("_c_legacy"),
        digest_bin(cvals).alias("_c_framed"),
        *[qcol(c).alias(f"curr_{c}") for c in payload],
    )
    cond = reduce(lambda a, b: a & b, [current_key(prev, curr, k) == F.col(p) for k, p in zip(keys, pks)])
    cond = cond & (F.col("_c_legacy") == F.col("_p_legacy"))
    pairs = curr_side.join(prev_side, on=cond, how="inner").where(F.col("_c_framed") != F.col("_p_framed"))
    return pairs.select(
        *[qcol(k) for k in keys],
        *[F.col(p_alias[c]) for c in payload],
        *[F.col(f"curr_{c}") for c in payload],
    )
