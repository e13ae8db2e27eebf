"""Byte-level text helpers for use inside Arrow tasks.

A batch of texts is one UTF-8 buffer with row offsets, so words, shingles and
character statistics come from a few NumPy passes over the buffer. Separators are
ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def row_blocks(texts: pa.Array, max_bytes: int = 2 << 20, max_rows: int = 2048) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column of texts into runs of at most ``max_rows`` whole rows of about ``max_bytes``.

    Yields (first row, offsets from 0, bytes). A null text counts as empty; a text
    longer than ``max_bytes`` forms a run of its own.
    """
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        stop = min(stop, row + max_rows, len(texts))
        yield row, ends[row : stop + 1] - ends[row], data[ends[row] : ends[stop]]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's range in those arrays."""
    inside = ~separator[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def single_spaced(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with every run of separators as one space and none at the start."""
    inside = ~separator[data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[first] = inside[first]
    places = np.concatenate(([0], np.cumsum(keep)))
    return np.where(inside, data, np.uint8(0x20))[keep], places[offsets]


def words_as_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Words as an Arrow array of strings."""
    lengths = ends - starts
    places = np.concatenate(([0], np.cumsum(lengths)))
    taken = np.repeat(starts - places[:-1], lengths) + np.arange(places[-1])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data[taken])])
