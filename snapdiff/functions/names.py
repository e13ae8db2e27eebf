"""Column-name helpers: exact quoting and collision-free internal names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_key_list(keys: str | Sequence[str]) -> list[str]:
    """Normalise a key argument: one name or any sequence of names, no repeats."""
    if isinstance(keys, str):
        out = [keys]
    else:
        try:
            out = list(keys)
        except TypeError as exc:
            raise ValueError("key_cols must be a non-empty list of column names") from exc
    if not out:
        raise ValueError("key_cols must be a non-empty list of column names")
    bad = [k for k in out if not isinstance(k, str)]
    if bad:
        raise ValueError(f"key_cols must be column names, got {bad!r}")
    seen: set[str] = set()
    dupes = [k for k in out if k in seen or seen.add(k)]
    if dupes:
        raise ValueError(f"key_cols repeats columns: {dupes}")
    return out


def fresh_name(base: str, taken: Iterable[str]) -> str:
    """An internal column name that clashes with none of ``taken`` (case-insensitively)."""
    lowered = {t.lower() for t in taken}
    name = base
    while name.lower() in lowered:
        name = "_" + name
    return name


def fresh_names(bases: Sequence[str], taken: Iterable[str]) -> list[str]:
    """Several internal names, distinct from ``taken`` and from each other."""
    used = list(taken)
    out = []
    for b in bases:
        n = fresh_name(b, used)
        used.append(n)
        out.append(n)
    return out
