"""Long-lived tables written by comparison runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_ID_COL = "run_id"
ATTEMPT_COL = "attempt"


def append_audit_run(audit: DataFrame, table_path: str, run_id: str) -> str:
    """Add one run's audit to a long-lived audit table, idempotently.

    The rows, with ``run_id``, go to a fresh folder for this attempt; only once
    they are all written is the attempt recorded in the table's commit log.
    Readers (:func:`read_audit_run`, :func:`read_audit_table`) see, per run id,
    the rows of its latest committed attempt: a rerun after a stop, or a plain
    repeat, leaves exactly one visible copy, other runs are untouched, a
    partial attempt is never visible, and no file is overwritten or removed.
    Returns the attempt's folder.
    """
    if not run_id:
        raise ValueError("run_id must be a non-empty string")
    if RUN_ID_COL in audit.columns:
        raise ValueError(f"the audit already has a {RUN_ID_COL!r} column")
    attempt = "a" + uuid.uuid4().hex
    base = table_path.rstrip("/")
    path = f"{base}/data/{ATTEMPT_COL}={attempt}"
    audit.withColumn(RUN_ID_COL, F.lit(run_id)).write.mode("errorifexists").parquet(path)
    spark = audit.sparkSession
    spark.createDataFrame(
        [(run_id, attempt)], f"{RUN_ID_COL} string, {ATTEMPT_COL} string"
    ).withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{base}/_commits")
    return path


def _visible(spark: SparkSession, table_path: str, run_id: str | None) -> DataFrame:
    base = table_path.rstrip("/")
    commits = spark.read.parquet(f"{base}/_commits")
    if run_id is not None:
        commits = commits.where(F.col(RUN_ID_COL) == run_id)
    latest = commits.groupBy(RUN_ID_COL).agg(
        F.max_by(ATTEMPT_COL, F.struct("committed_at", ATTEMPT_COL)).alias(ATTEMPT_COL)
    )
    rows = spark.read.parquet(f"{base}/data")
    if run_id is not None:
        rows = rows.where(F.col(RUN_ID_COL) == run_id)
    cols = [c for c in rows.columns if c != ATTEMPT_COL]
    return rows.join(latest, [RUN_ID_COL, ATTEMPT_COL], "left_semi").select(*cols)


def read_audit_run(spark: SparkSession, table_path: str, run_id: str) -> DataFrame:
    """One run's rows from its latest committed attempt."""
    return _visible(spark, table_path, run_id)


def read_audit_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Every run's rows, each from its latest committed attempt."""
    return _visible(spark, table_path, None)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new snapshot to a path that must not exist yet. The previous
    snapshot is never touched, and the new one becomes visible only when the
    job commits."""
    df.write.mode("errorifexists").parquet(path)
