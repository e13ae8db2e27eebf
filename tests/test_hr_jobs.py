"""The HR jobs against their reference SQL, run by DuckDB on the same tables."""

import pytest
from frames import data_dir, diff_report, duck_rows, spark_rows

from snapdiff.plans import hr, hr_sql

JOBS = [
    (hr.staff_snapshot_diff, hr_sql.STAFF_SNAPSHOT_DIFF_SQL),
    (hr.staff_inserts, hr_sql.STAFF_INSERTS_SQL),
    (hr.staff_updates, hr_sql.STAFF_UPDATES_SQL),
    (hr.staff_unchanged, hr_sql.STAFF_UNCHANGED_SQL),
    (hr.staff_diff_with_deletes, hr_sql.STAFF_DIFF_WITH_DELETES_SQL),
    (hr.roster_diff, hr_sql.ROSTER_DIFF_SQL),
    (hr.staff_latest_then_diff, hr_sql.STAFF_LATEST_THEN_DIFF_SQL),
    (hr.feed_batch_diff, hr_sql.FEED_BATCH_DIFF_SQL),
    (hr.staff_row_counts, hr_sql.STAFF_ROW_COUNTS_SQL),
    (hr.version_pair_counts, hr_sql.VERSION_PAIR_COUNTS_SQL),
    (hr.staff_change_counts, hr_sql.STAFF_CHANGE_COUNTS_SQL),
    (hr.staff_changed_columns, hr_sql.STAFF_CHANGED_COLUMNS_SQL),
    (hr.staff_column_change_frequency, hr_sql.STAFF_COLUMN_CHANGE_FREQUENCY_SQL),
    (hr.staff_key_audit, hr_sql.STAFF_KEY_AUDIT_SQL),
    (hr.staff_change_summary_by_department, hr_sql.STAFF_CHANGE_SUMMARY_BY_DEPARTMENT_SQL),
    (hr.roster_change_summary, hr_sql.ROSTER_CHANGE_SUMMARY_SQL),
    (hr.headcount_by_day, hr_sql.HEADCOUNT_BY_DAY_SQL),
    (hr.delivery_profile, hr_sql.DELIVERY_PROFILE_SQL),
    (hr.staff_changed_keys, hr_sql.STAFF_CHANGED_KEYS_SQL),
    (hr.staff_dimension, hr_sql.STAFF_DIMENSION_SQL),
    (hr.assignment_list_changes, hr_sql.ASSIGNMENT_LIST_CHANGES_SQL),
    (hr.feed_history, hr_sql.FEED_HISTORY_SQL),
    (hr.feed_replay_labels, hr_sql.FEED_REPLAY_LABELS_SQL),
    (hr.feed_replay_vs_snapshot, hr_sql.FEED_REPLAY_VS_SNAPSHOT_SQL),
    (hr.document_fingerprints, hr_sql.DOCUMENT_FINGERPRINTS_SQL),
    (hr.customer_legacy_fingerprints, hr_sql.CUSTOMER_LEGACY_FINGERPRINTS_SQL),
    (hr.staff_next_snapshot, hr_sql.STAFF_NEXT_SNAPSHOT_SQL),
    (hr.parquet_diff_to_audit, hr_sql.STAFF_SNAPSHOT_DIFF_SQL),
    (hr.append_staff_audit, hr_sql.STAFF_SNAPSHOT_DIFF_SQL),
]


# Keys whose replayed state is not determined: distinct candidate rows tie on
# every ordering column (time, source, batch, ingest time).
_TIED_STATE_KEYS = """
WITH cand AS (
  SELECT emp_id, 0 AS s, NULL::BIGINT AS b, NULL::TIMESTAMPTZ AS i, updated_at AS t,
         md5(CAST(ROW({payload}) AS VARCHAR)) AS h FROM staff_prev WHERE emp_id IS NOT NULL
  UNION ALL
  SELECT emp_id, 1, batch_no, ingested_at, updated_at,
         md5(CAST(ROW({payload}) AS VARCHAR)) FROM staff_batches WHERE emp_id IS NOT NULL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY emp_id ORDER BY t DESC NULLS LAST, s DESC,
                          b DESC NULLS LAST, i DESC NULLS LAST) AS rk FROM cand
)
SELECT emp_id FROM ranked WHERE rk = 1 GROUP BY emp_id HAVING count(DISTINCT h) > 1
""".format(payload=", ".join(hr_sql.STAFF_PAYLOAD))


def _tied_keys(folder):
    import duckdb

    con = duckdb.connect()
    for t in ("staff_prev", "staff_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return {r[0] for r in con.execute(_TIED_STATE_KEYS).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    cols = [c for c in df.columns if c not in ("load_timestamp", "run_id")]
    if job is hr.feed_history and scale == "odd":
        # Different rows tied on (emp_id, updated_at, batch_no, ingested_at)
        # may each be the kept version; the versions themselves are fixed.
        cols = ["emp_id", "valid_from", "valid_to", "is_current"]
    got = spark_rows(df, cols)
    want = duck_rows(folder, sql, cols)
    if job is hr.feed_replay_vs_snapshot and scale == "odd":
        tied = _tied_keys(folder)
        got = type(got)({r: n for r, n in got.items() if r[0] not in tied})
        want = type(want)({r: n for r, n in want.items() if r[0] not in tied})
    assert got == want, diff_report(got, want)


def test_audit_top_is_a_prefix_of_the_key_order(spark):
    folder = data_dir("sf0.01")
    top = hr.staff_audit_top(spark, folder).collect()
    full = sorted(
        (r.emp_id for r in hr.staff_snapshot_diff(spark, folder).select("emp_id").collect()),
        key=lambda k: (k is not None, k if k is not None else 0),
    )
    assert [r.emp_id for r in top] == full[:20]
    assert len({r.load_timestamp for r in top}) == 1


def test_schema_drift_between_export_and_feed(spark):
    got = {r.column_name: (r.status, r.curr_position) for r in hr.feed_schema_drift(spark, data_dir("sf0.01")).collect()}
    assert got["batch_no"] == ("only_curr", 1)
    assert got["ingested_at"] == ("only_curr", 2)
    assert got["source_file"] == ("only_curr", 3)
    assert sum(1 for s, _ in got.values() if s == "same") == 20


def test_latest_feed_row_per_employee(spark):
    """Brute force over the feed rows collected to the test."""
    folder = data_dir("sf0.01")
    feed = hr.feed_records(spark, folder).collect()
    best = {}
    for r in feed:
        if r.emp_id is None:
            continue
        key = (r.updated_at is not None, r.updated_at or 0, r.batch_no, r.ingested_at)
        if r.emp_id not in best or key > best[r.emp_id][0]:
            best[r.emp_id] = (key, r)
    got = {r.emp_id: (r.updated_at, r.batch_no, r.ingested_at) for r in hr.feed_latest_state(spark, folder).collect()}
    want = {k: (r.updated_at, r.batch_no, r.ingested_at) for k, (_, r) in best.items()}
    assert got == want


def test_parse_exports_counts(spark):
    folder = data_dir("sf0.01")
    parsed = hr.parse_exports(spark, folder).count()
    bad = hr.quarantined_export_lines(spark, folder).count()
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    data_lines = lines.where("line_no <> 1 AND trim(line) <> ''").count()
    assert parsed + bad == data_lines
    assert bad > 0
