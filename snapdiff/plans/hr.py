"""Comparison jobs over the HR tables of one folder.

Each function takes a session and a folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame (jobs that must write, such as
the audit sinks, write below the session's checkpoint folder and return what
they wrote, read back).

Tables: ``staff_prev`` and ``staff_curr`` (two exports of the employee table,
business key ``emp_id``), ``staff_batches`` (the daily change feed: batch
number, ingest time, source file, then the 20 employee columns),
``roster_prev``/``roster_curr`` (department assignments keyed by
``(dept_id, emp_id)``), ``export_lines`` (raw CSV exports, one row per line)
and ``departments``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.fingerprint import DELIMITED, FRAMED, with_fingerprint
from snapdiff.operators.approx import approx_distinct, hot_keys, update_share
from snapdiff.operators.daily import totals_by_day
from snapdiff.operators.diff import FLAG_COL, INSERT, LOAD_TS_COL, NO_CHANGE, UPDATE, diff
from snapdiff.operators.history import dimension_from_snapshots, scd2_versions
from snapdiff.operators.inspect import (
    change_counts,
    changed_columns,
    column_change_counts,
    key_audit,
    schema_drift,
)
from snapdiff.operators.joined import join_changes
from snapdiff.operators.latest import keep_latest_rows, latest_per_key
from snapdiff.operators.load import load_batches
from snapdiff.operators.merge import apply_changes
from snapdiff.operators.profile import column_profile
from snapdiff.operators.replay import diff_against_replay, replay_labels
from snapdiff.operators.report import ordered, row_counts
from snapdiff.sources.audit_table import append_audit_run, read_audit_run, write_snapshot
from snapdiff.sources.csv_lines import EMPLOYEE_EXPORT_SCHEMA, parse_csv_lines
from snapdiff.sources.snapshots import new_work_dir, read_audit, read_table, write_audit

EMP_KEY = "emp_id"
# The employee record, in table order.
STAFF_COLUMNS = [
    "emp_id", "first_name", "last_name", "dept", "role", "location", "salary", "bonus", "age",
    "years_exp", "manager_id", "team_size", "rating", "status", "email", "skills", "contact",
    "hired_on", "updated_at", "notes",
]
ROSTER_KEY = ["dept_id", "emp_id"]
BATCH_COL, INGEST_COL, SOURCE_COL = "batch_no", "ingested_at", "source_file"
EVENT_TIME_COL = "updated_at"
# Export files of each snapshot date, as file-name patterns.
PREV_EXPORT_DATE, CURR_EXPORT_DATE = "2026-09-01", "2026-10-31"
PREV_EXPORT_FILES = "hr_export_2026-09-01_*"
CURR_EXPORT_FILES = "hr_export_2026-10-31_*"


def staff_snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "staff_prev"), read_table(spark, folder, "staff_curr")


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_batches")


# ---------------------------------------------------------------- comparisons


def _like(files: str) -> str:
    """A file pattern as a LIKE pattern: only ``*`` stands for other text."""
    return files.replace("_", "\\_").replace("*", "%")


def staff_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every current employee row labelled I, U or NC against the previous export."""
    prev, curr = staff_snapshots(spark, folder)
    return diff(prev, curr, EMP_KEY).audit


def staff_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Current employee rows with no previous row of the same non-NULL emp_id."""
    prev, curr = staff_snapshots(spark, folder)
    return diff(prev, curr, EMP_KEY).inserts


def staff_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Changed employee rows, one per (current, differing previous) pair."""
    prev, curr = staff_snapshots(spark, folder)
    return diff(prev, curr, EMP_KEY).updates


def staff_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Employee rows equal in every column to a previous row of the same emp_id."""
    prev, curr = staff_snapshots(spark, folder)
    return diff(prev, curr, EMP_KEY).unchanged


def staff_diff_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The full comparison plus a D row for every previous row that is gone."""
    prev, curr = staff_snapshots(spark, folder)
    return diff(prev, curr, EMP_KEY, with_deletes=True).audit


def roster_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Department assignments labelled on the two-column key (dept_id, emp_id)."""
    prev = read_table(spark, folder, "roster_prev")
    curr = read_table(spark, folder, "roster_curr")
    return diff(prev, curr, ROSTER_KEY).audit


def staff_latest_then_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports reduced to their newest distinct rows per emp_id, then
    compared, so repeated keys no longer multiply."""
    prev, curr = staff_snapshots(spark, folder)
    return diff(
        keep_latest_rows(prev, EMP_KEY, EVENT_TIME_COL),
        keep_latest_rows(curr, EMP_KEY, EVENT_TIME_COL),
        EMP_KEY,
    ).audit


def feed_batch_diff(spark: SparkSession, folder: str, batch_no: int = 60) -> DataFrame:
    """One daily feed batch (by default the last of a 60-day feed) labelled against the
    previous export with the small-side plan: the batch's keys are broadcast to
    prune the previous index before anything is shuffled."""
    feed = feed_records(spark, folder)
    batch = feed.where(F.col(BATCH_COL) == F.lit(batch_no)).select(*STAFF_COLUMNS)
    prev = read_table(spark, folder, "staff_prev")
    return diff(prev, batch, EMP_KEY, broadcast_curr=True).audit


def staff_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each export (``side``, ``row_count``), every row counted."""
    return row_counts(*staff_snapshots(spark, folder))


def staff_audit_top(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` audit rows by ascending key, NULL keys first (a top-k,
    planned as a per-task partial top-k plus one small merge)."""
    prev, curr = staff_snapshots(spark, folder)
    return ordered(diff(prev, curr, EMP_KEY).audit, EMP_KEY, n)


def version_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Two exports of the version log compared, in which one employee may hold a large
    share of both: each current row once per flag, with the number of its pairs."""
    changes = diff(read_table(spark, folder, "versions_prev"), read_table(spark, folder, "versions_curr"), EMP_KEY)
    counted = changes.weighted.withColumnRenamed(changes.weight_col, "pair_count")
    return counted.select(*STAFF_COLUMNS, FLAG_COL, "pair_count", LOAD_TS_COL)


def staff_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per flag I, U, NC of the comparison, plus D for vanished rows."""
    prev, curr = staff_snapshots(spark, folder)
    return change_counts(prev, curr, EMP_KEY, with_deletes=True)


def staff_changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For each updated pair, the names of the columns that changed."""
    prev, curr = staff_snapshots(spark, folder)
    return changed_columns(prev, curr, EMP_KEY, order_col=EVENT_TIME_COL)


def staff_column_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many updated pairs changed each employee column."""
    prev, curr = staff_snapshots(spark, folder)
    return column_change_counts(prev, curr, EMP_KEY)


def staff_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated emp_id values of both exports with their row counts."""
    prev, curr = staff_snapshots(spark, folder)
    return key_audit(prev, EMP_KEY, "staff_prev").unionByName(key_audit(curr, EMP_KEY, "staff_curr"))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, dropped or retyped between the previous export and the feed."""
    return schema_drift(spark, read_table(spark, folder, "staff_prev"), feed_records(spark, folder))


def _dept_key():
    # Edge white space (Unicode) removed, then lower case.
    return F.lower(F.regexp_replace(F.col("dept"), r"(?U)^\s+|\s+$", ""))


def staff_change_summary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and unchanged employee rows per normalised department."""
    prev, curr = staff_snapshots(spark, folder)
    cs = diff(prev, curr, EMP_KEY)
    w = F.col(cs.weight_col)

    def count_of(flag):
        return F.sum(F.when(F.col(FLAG_COL) == flag, w).otherwise(F.lit(0))).cast("long")

    return cs.weighted.groupBy(_dept_key().alias("dept_key")).agg(
        count_of(INSERT).alias("inserted"),
        count_of(UPDATE).alias("updated"),
        count_of(NO_CHANGE).alias("unchanged"),
    )


def headcount_by_day(spark: SparkSession, folder: str, first: date = date(2026, 9, 1), last: date = date(2026, 10, 31)) -> DataFrame:
    """Employees and payroll per day, normalised department and status, dated by
    when changes took effect."""
    columns = [EMP_KEY, EVENT_TIME_COL, BATCH_COL, "salary", "status", _dept_key().alias("dept_key")]
    exported = read_table(spark, folder, "staff_prev").withColumn(BATCH_COL, F.lit(0).cast("long"))
    states = exported.select(*columns).unionByName(feed_records(spark, folder).select(*columns))
    ties = [BATCH_COL, "salary", "dept_key", "status"]
    totals = totals_by_day(states, EMP_KEY, EVENT_TIME_COL, ties, ["dept_key", "status"], "salary", first, last)
    return totals.withColumnsRenamed({"keys": "headcount", "total": "payroll"})


def delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct, new and gone values of every column of both exports, to
    look at before loading them."""
    profiles = [
        column_profile(*(read_table(spark, folder, f"{name}_{side}") for side in ("prev", "curr"))).select(F.lit(name).alias("export_name"), "*")
        for name in ("staff", "roster")
    ]
    return profiles[0].unionByName(profiles[1])


def roster_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: assignments inserted, updated, unchanged and removed."""
    prev = read_table(spark, folder, "roster_prev")
    curr = read_table(spark, folder, "roster_curr")
    depts = read_table(spark, folder, "departments").select("dept_id", "dept_name")
    cs = diff(prev, curr, ROSTER_KEY)
    w = F.col(cs.weight_col)

    def count_of(flag):
        return F.sum(F.when(F.col(FLAG_COL) == flag, w).otherwise(F.lit(0))).cast("long")

    labelled = cs.weighted.groupBy(F.col("dept_id").alias("_d")).agg(
        count_of(INSERT).alias("inserted"),
        count_of(UPDATE).alias("updated"),
        count_of(NO_CHANGE).alias("unchanged"),
    )
    curr_keys = curr.where(F.col("dept_id").isNotNull() & F.col("emp_id").isNotNull()).select(
        F.col("dept_id").alias("_cd"), F.col("emp_id").alias("_ce")
    ).distinct()
    removed = (
        prev.select("dept_id", "emp_id")
        .join(
            curr_keys,
            on=(F.col("dept_id") == F.col("_cd")) & (F.col("emp_id") == F.col("_ce")),
            how="left_anti",
        )
        .groupBy(F.col("dept_id").alias("_r"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    out = depts.join(labelled, depts.dept_id == labelled._d, "left").join(
        removed, depts.dept_id == removed._r, "left"
    )
    return out.select(
        "dept_id",
        "dept_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged", "removed")],
    )


def staff_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every employee from the two exports: closed for those changed or gone, open for the current ones."""
    return dimension_from_snapshots(*staff_snapshots(spark, folder), EMP_KEY, EVENT_TIME_COL, PREV_EXPORT_DATE, CURR_EXPORT_DATE)


def assignment_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to add to and remove from the published list of assignments with their employees' names and roles."""
    roster = read_table(spark, folder, "roster_prev"), read_table(spark, folder, "roster_curr")
    return join_changes(
        roster, staff_snapshots(spark, folder), EMP_KEY, ["dept_id", EMP_KEY, "assignment_role", "alloc_pct"], ["first_name", "last_name", "role", "status"]
    )


def staff_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct emp_id values with an insert or update, and which of the two."""
    prev, curr = staff_snapshots(spark, folder)
    cs = diff(prev, curr, EMP_KEY)
    return (
        cs.weighted.where(F.col(FLAG_COL).isin(INSERT, UPDATE) & F.col(EMP_KEY).isNotNull())
        .groupBy(EMP_KEY)
        .agg(F.max(FLAG_COL).alias("change"))
    )


# ------------------------------------------------------------ the change feed


def feed_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Newest feed row per emp_id by (updated_at, batch_no, ingested_at);
    a late arrival never overrides a newer row."""
    feed = feed_records(spark, folder)
    return latest_per_key(feed, EMP_KEY, [EVENT_TIME_COL, BATCH_COL, INGEST_COL])


def feed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history (valid_from, valid_to, is_current) of every employee."""
    feed = feed_records(spark, folder)
    return scd2_versions(feed, EMP_KEY, EVENT_TIME_COL, [BATCH_COL, INGEST_COL], STAFF_COLUMNS)


def feed_replay_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed row labelled against the state left by the batches before it."""
    prev = read_table(spark, folder, "staff_prev")
    feed = feed_records(spark, folder)
    return replay_labels(prev, feed, EMP_KEY, EVENT_TIME_COL, BATCH_COL, INGEST_COL, STAFF_COLUMNS)


def feed_replay_vs_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current export labelled against the previous export with the whole
    feed replayed onto it: NC rows are reproduced by the feed."""
    prev, curr = staff_snapshots(spark, folder)
    feed = feed_records(spark, folder)
    return diff_against_replay(prev, feed, curr, EMP_KEY, EVENT_TIME_COL, BATCH_COL, INGEST_COL)


def load_master(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feed batches into the employee master and return the tally per batch.

    The new master, the audit of inserted and updated images and the rejected rows are
    written below the session's checkpoint folder. The tally comes last, so where it exists
    the others are complete.
    """
    loaded = load_batches(read_table(spark, folder, "staff_prev"), feed_records(spark, folder), EMP_KEY, EVENT_TIME_COL, BATCH_COL, STAFF_COLUMNS)
    out = new_work_dir(spark, "master")
    write_snapshot(loaded.master, f"{out}/master")
    write_audit(loaded.audit, f"{out}/audit")
    write_snapshot(loaded.rejected, f"{out}/rejected")
    write_snapshot(loaded.tally, f"{out}/tally")
    return spark.read.parquet(f"{out}/tally")


def feed_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """emp_id values holding a large share of the feed, with their shares."""
    return hot_keys(feed_records(spark, folder), EMP_KEY)


# ------------------------------------------------------------------ estimates

_KEYED_TABLES = ["staff_prev", "staff_curr", "staff_batches", "roster_prev", "roster_curr"]


def approx_employee_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct emp_id values per HR table (within 2%)."""
    parts = [
        approx_distinct(read_table(spark, folder, t), EMP_KEY).select(
            F.lit(t).alias("table_name"), "approx_keys"
        )
        for t in _KEYED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_staff_change_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of matched employee rows that changed."""
    prev, curr = staff_snapshots(spark, folder)
    return update_share(prev, curr, EMP_KEY)


# -------------------------------------------------------------- fingerprints


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the framed SHA-256 digest of (text, lang)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_fingerprint(docs, ["text", "lang"], "row_hash", FRAMED)


def customer_legacy_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with the legacy pipe-joined digest of its payload."""
    cust = read_table(spark, folder, "customer").select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")
    return with_fingerprint(cust, ["c_name", "c_nationkey", "c_mktsegment"], "row_hash", DELIMITED)


# ------------------------------------------------------------------ CSV input


def parse_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of the raw CSV exports, typed; malformed lines set aside."""
    return parse_csv_lines(read_table(spark, folder, "export_lines"), EMPLOYEE_EXPORT_SCHEMA).rows


def quarantined_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that could not be read, with the reason."""
    return parse_csv_lines(read_table(spark, folder, "export_lines"), EMPLOYEE_EXPORT_SCHEMA).quarantine


def csv_snapshot_diff_job(
    spark: SparkSession,
    folder: str,
    prev_files: str = PREV_EXPORT_FILES,
    curr_files: str = CURR_EXPORT_FILES,
    keys=(EMP_KEY,),
) -> DataFrame:
    """The command-line job over CSV exports: both sides parsed with one
    schema, compared on ``keys``, the audit ordered by the keys (NULL first)."""
    lines = read_table(spark, folder, "export_lines")
    cols = [f.name for f in EMPLOYEE_EXPORT_SCHEMA.fields]

    def side(pattern: str) -> DataFrame:
        # Select the side's files first, so each line is parsed once.
        picked = lines.where(F.col("file_name").like(_like(pattern)))
        return parse_csv_lines(picked, EMPLOYEE_EXPORT_SCHEMA).rows.select(*cols)

    return ordered(diff(side(prev_files), side(curr_files), list(keys)).audit, list(keys))


def csv_export_row_counts(
    spark: SparkSession,
    folder: str,
    prev_files: str = PREV_EXPORT_FILES,
    curr_files: str = CURR_EXPORT_FILES,
) -> DataFrame:
    """What the CSV job reports before comparing: per side, the rows read and
    the data lines set aside (``side``, ``row_count``, ``quarantined``)."""
    lines = read_table(spark, folder, "export_lines")
    side = (
        F.when(F.col("file_name").like(_like(prev_files)), F.lit("prev"))
        .when(F.col("file_name").like(_like(curr_files)), F.lit("curr"))
    )
    parsed = parse_csv_lines(lines.where(side.isNotNull()), EMPLOYEE_EXPORT_SCHEMA)
    good = parsed.rows.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = parsed.quarantine.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("quarantined"))
    sides = spark.createDataFrame([("prev",), ("curr",)], "side string")
    return sides.join(good, "side", "left").join(bad, "side", "left").select(
        "side",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
    )


# --------------------------------------------------------------- table sinks


def parquet_diff_to_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the Parquet exports and write the audit partitioned by flag to a
    new folder (failing if it exists); return the audit read back."""
    prev, curr = staff_snapshots(spark, folder)
    out = new_work_dir(spark, "audit")
    write_audit(diff(prev, curr, EMP_KEY).audit, out)
    return read_audit(spark, out)


def append_staff_audit(spark: SparkSession, folder: str, run_id: str = "r1", table_path: str | None = None) -> DataFrame:
    """Append this run's audit to a long-lived audit table (a rerun of the same
    run id replaces its rows) and return the table's rows of the run."""
    prev, curr = staff_snapshots(spark, folder)
    table = table_path or new_work_dir(spark, "audit-table")
    append_audit_run(diff(prev, curr, EMP_KEY).audit, table, run_id)
    return read_audit_run(spark, table, run_id)


def staff_next_snapshot(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Upsert the current export into the previous one by emp_id and write the
    result as a new snapshot; return it, read back."""
    prev, curr = staff_snapshots(spark, folder)
    out = out_path or new_work_dir(spark, "snapshot")
    write_snapshot(apply_changes(prev, curr, EMP_KEY), out)
    return spark.read.parquet(out)
