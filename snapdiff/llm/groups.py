"""Reading the groups of a sorted partition from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``keys``, with the groups' bounds.

    Group i of a table is the rows from ``bounds[i]`` to ``bounds[i + 1]``. Only the last
    group of a batch waits for the next one. Keys are integers without nulls.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = _changes(batch, keys)
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield _bounded(held, keys)
            held = []
        if len(changed):
            yield _bounded([*held, batch.slice(0, changed[-1])], keys)
            held = [batch.slice(changed[-1])]
        else:
            held.append(batch)
    if held:
        yield _bounded(held, keys)


def _changes(rows: pa.RecordBatch | pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Rows that begin a group, but for the first."""
    new = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = rows.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.flatnonzero(new) + 1


def _bounded(batches: list[pa.RecordBatch], keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, np.concatenate(([0], _changes(table, keys), [table.num_rows]))
