"""Reading snapshots and writing audit tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapdiff.operators.diff import FLAG_COL


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_snapshot(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read one snapshot.

    Parquet carries its schema. For CSV, pass ``schema`` so both sides of a
    comparison share one set of types; without it, types are inferred from this
    file alone, and one side may read a column as an integer where the other
    reads a double (then every such value compares as changed).
    """
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", header)
        if schema is not None:
            reader = reader.schema(schema)
        else:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    raise ValueError(f"unsupported snapshot format {fmt!r}; use 'parquet' or 'csv'")


def write_audit(audit: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an audit table as Parquet with one folder per change flag.

    The default mode fails, writing nothing, when ``path`` already exists.
    """
    audit.write.mode(mode).partitionBy(FLAG_COL).parquet(path)


def read_audit(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back an audit written by :func:`write_audit`; ``cdc_flag`` comes last."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    Clusters name it with ``spark.checkpoint.dir``; without it this fails there, as
    executors don't share a temporary folder. A local session then gets one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="snapdiff-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below :func:`scratch_root` for one run."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
