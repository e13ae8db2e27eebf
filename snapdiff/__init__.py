"""snapdiff: find what changed between two versions of a table, on Spark.

Given a previous snapshot, current data and key columns, :func:`diff` labels
every current row inserted (``I``), updated (``U``) or unchanged (``NC``) —
optionally also reporting vanished rows (``D``) — using NULL-aware row
fingerprints and one distributed join built only from Spark's DataFrame API.
"""

from snapdiff.functions.fingerprint import digest_hex, with_fingerprint
from snapdiff.operators.approx import approx_distinct, hot_keys, update_share
from snapdiff.operators.history import scd2_versions
from snapdiff.operators.inspect import (
    change_counts,
    changed_columns,
    column_change_counts,
    key_audit,
    legacy_digest_misses,
    schema_drift,
)
from snapdiff.operators.latest import keep_latest_rows, latest_per_key
from snapdiff.operators.merge import apply_changes
from snapdiff.operators.replay import diff_against_replay, replay_labels
from snapdiff.operators.report import audit_table, ordered, row_counts

__all__ = [
    "apply_changes",
    "approx_distinct",
    "hot_keys",
    "update_share",
    "change_counts",
    "changed_columns",
    "column_change_counts",
    "diff_against_replay",
    "digest_hex",
    "keep_latest_rows",
    "key_audit",
    "latest_per_key",
    "legacy_digest_misses",
    "ordered",
    "replay_labels",
    "row_counts",
    "scd2_versions",
    "schema_drift",
    "with_fingerprint",
]
