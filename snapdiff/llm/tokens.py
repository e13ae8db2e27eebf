"""Byte-pair token ids of whole texts, computed once per distinct word of a block."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from snapdiff.llm.texts import row_blocks

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer words go to the slower encoder, which has no limit on runs of blanks.
LONG_WORD = 20_000


class Vocabulary:
    """A byte-pair vocabulary stored as ``<path>.tiktoken`` (ranks) and ``<path>.json``.

    Both files give the same ids; the first is read by the faster encoder. Special tokens
    written out in a text get their own ids.
    """

    def __init__(self, path: str) -> None:
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.slow = Tokenizer.from_file(f"{path}.json")
        special = {token.content: i for i, token in self.slow.get_added_tokens_decoder().items()}
        ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        sizes = {rank: len(token) for token, rank in ranks.items()} | {i: len(token.encode()) for token, i in special.items()}
        self.token_bytes = np.zeros(max(sizes) + 1, dtype=np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_WORD:
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the words, with each word's first place among them and number of ids.

        Words that begin with a blank and end visibly are encoded as one text: no token
        spans two of them, so the tokens' byte lengths tell where each word ends.
        """
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        plain = (ends[1:] - ends[:-1] > 1) & (ends[1:] - ends[:-1] <= LONG_WORD)
        first, last = data[ends[:-1][plain]], ends[1:][plain] - 1
        plain[plain] = _blank(first) & _visible(data[last - 1], data[last])
        joined = words.filter(pa.array(plain))
        together = self.fast.encode_to_numpy("".join(joined.to_numpy(zero_copy_only=False)), allowed_special="all") if len(joined) else np.empty(0, np.uint32)
        alone = [np.asarray(self.encode(w), np.uint32) for w in words.filter(pa.array(~plain)).to_numpy(zero_copy_only=False)]
        counts = np.zeros(len(words), dtype=np.int64)
        word_ends = np.cumsum(np.diff(ends)[plain])
        counts[plain] = np.diff(np.searchsorted(np.cumsum(self.token_bytes[together]), word_ends) + 1, prepend=0)
        counts[~plain] = list(map(len, alone))
        starts = np.zeros(len(words), dtype=np.int64)
        starts[plain] = np.cumsum(counts[plain]) - counts[plain]
        starts[~plain] = len(together) + np.cumsum(counts[~plain]) - counts[~plain]
        return np.concatenate([together, *alone]), starts, counts


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once in each Python process."""
    return Vocabulary(os.path.expanduser(path))


def _blank(byte: np.ndarray) -> np.ndarray:
    return (byte == 0x20) | (byte == 0x0A)


def _visible(before: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """True where a character surely is no white space: ASCII and the accented Latin letters."""
    return ((byte > 0x20) & (byte < 0x7F)) | ((before == 0xC3) & (byte >= 0x80))


def token_blocks(texts: pa.Array, path: str, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of (first row, ids of all rows, bounds of the rows), each row closed by id ``end``.

    No token holds a visible character followed by white space, so texts are cut there
    and only the distinct words of a block are encoded.
    """
    for row, offsets, data in row_blocks(texts, max_bytes=4 << 20, max_rows=1 << 16):
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[2:-1] = _blank(data[2:]) & _visible(data[:-2], data[1:-1])
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(
            pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        ids, starts, counts = vocabulary(path).encode_words(words.dictionary)
        ids, starts, counts = np.append(ids, np.uint32(end)), np.append(starts, len(ids)), np.append(counts, 1)
        bounds = np.searchsorted(cuts[:-1], offsets)
        order = np.insert(words.indices.to_numpy(), bounds[1:], len(counts) - 1)
        places = np.concatenate(([0], np.cumsum(counts[order])))
        yield row, ids[np.repeat(starts[order] - places[:-1], counts[order]) + np.arange(places[-1])], places[bounds + np.arange(len(bounds))]
