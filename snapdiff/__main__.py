"""Command-line comparison of two snapshots.

    spark-submit --py-files snapdiff.zip -m snapdiff \\
        --prev /data/staff/2026-09-01 --curr /data/staff/2026-10-31 \\
        --keys emp_id --format parquet --out /data/audit/2026-10-31

Reads both snapshots (CSV files share one schema when ``--schema`` is given,
else each side's types are inferred), reports each side's row count, compares
them on the keys and either writes the audit partitioned by flag (``--out``,
which must not exist) or prints its first rows in key order.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import diff
from snapdiff.sources.snapshots import read_snapshot, write_audit


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="snapdiff", description="Label current rows I/U/NC against a previous snapshot.")
    p.add_argument("--prev", required=True, help="previous snapshot path")
    p.add_argument("--curr", required=True, help="current snapshot path")
    p.add_argument("--keys", default="emp_id", help="comma-separated key columns (default emp_id)")
    p.add_argument("--format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--schema", default=None, help="DDL schema shared by both CSV sides")
    p.add_argument("--with-deletes", action="store_true", help="also report vanished rows as D")
    p.add_argument("--out", default=None, help="write the audit here, partitioned by cdc_flag")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("snapdiff").config("spark.ui.enabled", "false").getOrCreate()
    prev = read_snapshot(spark, args.prev, args.format, schema=args.schema)
    curr = read_snapshot(spark, args.curr, args.format, schema=args.schema)
    keys = [k.strip() for k in args.keys.split(",") if k.strip()]
    print(f"previous rows: {prev.count()}")
    print(f"current rows:  {curr.count()}")
    audit = diff(prev, curr, keys, with_deletes=args.with_deletes).audit
    if args.out:
        write_audit(audit, args.out)
        print(f"audit written to {args.out}")
    else:
        audit.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
