"""Producing the next snapshot from the previous one and current data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.names import fresh_names, qcol
from snapdiff.operators.diff import validate_inputs


def apply_changes(prev: DataFrame, curr: DataFrame, key_cols) -> DataFrame:
    """Upsert ``curr`` into ``prev`` by key; absence is not deletion.

    The result holds every current row as stored (repeats kept), the previous
    rows of keys the current data does not mention, and every row with a NULL
    key from both sides, in the current table's column order. Only the distinct
    current keys meet the previous table in the anti join.
    """
    keys = validate_inputs(prev, curr, key_cols)
    ct = {f.name: f.dataType for f in curr.schema.fields}
    pks = fresh_names([f"_pk{i}" for i in range(len(keys))], list(prev.columns) + list(curr.columns))
    any_null = reduce(lambda a, b: a | b, [qcol(k).isNull() for k in keys])
    curr_keys = (
        curr.where(~any_null).select(*[qcol(k).alias(p) for k, p in zip(keys, pks)]).distinct()
    )
    cond = reduce(lambda a, b: a & b, [qcol(k) == F.col(p) for k, p in zip(keys, pks)])
    aligned_prev = prev.select(*[qcol(c).cast(ct[c]).alias(c) for c in curr.columns])
    kept = aligned_prev.where(~any_null).join(curr_keys, on=cond, how="left_anti")
    null_prev = aligned_prev.where(any_null)
    return curr.unionByName(kept).unionByName(null_prev)
