"""Helpers for tests: compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v).hex()
    return v


def spark_rows(df, cols=None) -> Counter:
    cols = cols or [c for c in df.columns if c != "load_timestamp"]
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(folder: str, sql: str, cols) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    names = [d[0] for d in cur.description]
    out = Counter()
    for row in cur.fetchall():
        out[tuple(_norm(v) for v in row)] += 1
    assert names == list(cols)
    return out


def diff_report(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
