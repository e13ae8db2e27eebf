"""The classic three-output change-capture interface, for callers built on it.

``run_cdc`` returns the three outputs (inserts, updates, unchanged);
``compute_row_hash`` appends the legacy pipe-joined digest, which equals
digests stored by older jobs; ``get_non_key_cols`` lists the payload columns;
``validate_inputs`` checks arguments (and also rejects current columns missing
from the previous table and the reserved output names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapdiff.functions.fingerprint import DELIMITED, with_fingerprint
from snapdiff.operators.diff import (
    DELETE,
    FLAG_COL,
    INSERT,
    LOAD_TS_COL,
    NO_CHANGE,
    UPDATE,
    run_cdc,
    validate_inputs,
)

# Flag values, the flag and load-time columns, and the digest column names.
CDC_FLAG_INSERT = INSERT
CDC_FLAG_UPDATE = UPDATE
CDC_FLAG_NO_CHANGE = NO_CHANGE
CDC_FLAG_DELETE = DELETE
CDC_FLAG_COL = FLAG_COL
LOAD_TIMESTAMP_COL = LOAD_TS_COL
ROW_HASH_COL = "row_hash"


def get_non_key_cols(df: DataFrame, key_cols) -> list[str]:
    """Columns of ``df`` outside the key, in table order."""
    return [c for c in df.columns if c not in key_cols]


def compute_row_hash(df: DataFrame, non_key_cols) -> DataFrame:
    """Append ``row_hash``, the legacy SHA-256 of the ``|``-joined text."""
    return with_fingerprint(df, list(non_key_cols), ROW_HASH_COL, DELIMITED)


__all__ = [
    "CDC_FLAG_COL",
    "CDC_FLAG_DELETE",
    "CDC_FLAG_INSERT",
    "CDC_FLAG_NO_CHANGE",
    "CDC_FLAG_UPDATE",
    "LOAD_TIMESTAMP_COL",
    "ROW_HASH_COL",
    "compute_row_hash",
    "get_non_key_cols",
    "run_cdc",
    "validate_inputs",
]
