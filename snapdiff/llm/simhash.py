"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

A fingerprint has eight bytes. Two fingerprints that differ in at most three bits
agree in at least five of their bytes, at the same positions. The index therefore
posts each distinct fingerprint under groups of four positional bytes, chosen so that
any three positions leave at least one group untouched; within a posting list the
shared positional bytes of a pair are counted, pairs with fewer than the guaranteed
five are set aside, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.names import fresh_names
from snapdiff.llm.components import connected_components
from snapdiff.llm.groups import whole_groups
from snapdiff.llm.texts import LOWER, row_blocks, single_spaced, word_spans
from snapdiff.sources.snapshots import scratch_root

#: The 14 groups of four byte positions in which every three positions occur together
#: exactly once. The complement of each group is a group too.
POSITION_GROUPS = [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]

#: Posting lists above this length are compared within lists of one more shared byte.
LONG_LIST = 4096


def simhash(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """The 64-bit fingerprint of each text, as unsigned integers.

    A-Z are lower-cased and the shingles of ``shingle_words`` words, joined by single
    spaces and counted as often as they occur, are hashed with XXH64 (seed 42). A bit is
    set where more than half of the hashes have it. A text with fewer words is one
    shingle; one without words, or null, has fingerprint zero.
    """
    out = np.zeros(len(texts), dtype=np.uint64)
    for row, offsets, data in row_blocks(texts):
        data, offsets = single_spaced(LOWER[data], offsets)
        starts, ends, rows = word_spans(data, offsets)
        words = np.diff(rows)
        count = np.where(words >= shingle_words, words - shingle_words + 1, np.minimum(words, 1))
        first_of_row = np.concatenate(([0], np.cumsum(count)))
        if not first_of_row[-1]:
            continue
        first = np.repeat(rows[:-1] - first_of_row[:-1], count) + np.arange(first_of_row[-1])
        last = np.minimum(first + shingle_words - 1, np.repeat(rows[1:] - 1, count))
        raw, digest = data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(raw[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)),
            dtype=np.uint64, count=len(first),
        )
        out[row : row + len(words)] = _majority(hashes, first_of_row)
    return out


def _majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits set in over half of each row's hashes; ``bounds`` delimits the rows."""
    # Four 16-bit counters share a word, so runs of at most 65,535 hashes are summed at a time.
    filled = np.flatnonzero(np.diff(bounds))
    runs = np.union1d(bounds[filled], np.arange(0, len(hashes), 65_535))
    owner = np.searchsorted(bounds[filled], runs, side="right") - 1
    half, out = np.diff(bounds)[filled] // 2, np.zeros(len(bounds) - 1, dtype=np.uint64)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & np.uint64(0x0001000100010001), runs)
        for lane in range(4):
            counts = np.bincount(owner, weights=(sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF), minlength=len(filled))
            out[filled] |= (counts > half).astype(np.uint64) << np.uint64(16 * lane + shift)
    return out


def with_simhash(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the text column replaced by ``fingerprint``, a signed 64-bit integer."""
    at = docs.columns.index(text)
    kept = [f for f in docs.schema.fields if f.name not in (text, "fingerprint")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = simhash(batch.column(at), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(prints)], [*(f.name for f in kept), "fingerprint"]
            )

    return docs.mapInArrow(compute, T.StructType([*kept, T.StructField("fingerprint", T.LongType(), False)]))


def near_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of one posting list as all its near pairs would.

    Each fingerprint is compared with those not reached yet, so a list of n copies
    gives n - 1 links instead of n * (n - 1) / 2.
    """
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            differing = left ^ one
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            if near.any():
                yield np.full(near.sum(), one), left[near]
                reached.extend(left[near])
                left = left[~near]


def _list_links(groups: Iterator[tuple[pa.Table, np.ndarray]], max_bits: int, long_list: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The links of every posting list with more than one fingerprint."""
    for rows, bounds in groups:
        prints = rows.column("fingerprint").to_numpy().view(np.uint64)
        for i in np.flatnonzero(np.diff(bounds) > 1):
            members = prints[bounds[i] : bounds[i + 1]]
            if len(members) <= long_list:
                yield from near_links(members, max_bits)
                continue
            # Near pairs share a fifth byte, at one of the four positions that the list leaves open.
            for position in set(range(8)) - set(POSITION_GROUPS[rows.column("positions")[int(bounds[i])].as_py()]):
                byte = (members >> np.uint64(8 * position)) & np.uint64(0xFF)
                for value in np.unique(byte):
                    yield from near_links(members[byte == value], max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int = 3, long_list: int = LONG_LIST) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct ``fingerprint``. The links hold every pair's
    connection, directly or through others, but not every pair. ``max_bits`` is at most 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees shared bytes for at most 3 differing bits")

    def bytes_at(group: tuple[int, ...]) -> Column:
        mask = sum(0xFF << (8 * position) for position in group)
        return F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _list_links(whole_groups(batches, ("positions", "bytes")), max_bits, long_list):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    postings = prints.select(F.posexplode(F.array(*map(bytes_at, POSITION_GROUPS))).alias("positions", "bytes"), "fingerprint")
    return (
        postings.repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes", "fingerprint")
        .mapInArrow(compute, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: its id, ``extra`` columns, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included (null only where the whole group has no id). Exact copies share one entry
    of the index, so a group of copies of any size costs one comparison. Texts without
    words have fingerprint zero and are linked like any others.
    """
    return _rooted_groups(docs, doc_id, text, shingle_words, max_bits, extra).drop("_root")


def _rooted_groups(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int, extra: tuple[str, ...]) -> DataFrame:
    """:func:`simhash_groups` with ``_root``, a fingerprint of the group, which no other group has."""
    scratch_root(docs.sparkSession)
    prints = with_simhash(docs.select(doc_id, *extra, text), text, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("_root")
    )
    smallest = rooted.groupBy("_root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.join(smallest, "_root").select("fingerprint", "component_id", "_root")
    return prints.join(labelled, "fingerprint").select(doc_id, *extra, "fingerprint", "component_id", "_root")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each SimHash group, all columns kept.

    The document with the smallest id stays; among repeated ids, the one whose text
    hashes lowest; of repeated rows, any one. A null id comes after all others.
    """
    key, row = fresh_names(["_text_key", "_row_of_key"], docs.columns)
    keyed = docs.withColumn(key, F.xxhash64(text))
    groups = _rooted_groups(keyed, doc_id, text, shingle_words, max_bits, (key,))
    stays = groups.groupBy("_root").agg(
        F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(key).alias("text_key"))).alias("first")
    ).select("first.id", "first.text_key")
    one = Window.partitionBy(doc_id, key).orderBy(F.lit(0))
    return (
        keyed.withColumn(row, F.row_number().over(one)).where(F.col(row) == 1)
        .join(stays, F.col(doc_id).eqNullSafe(stays["id"]) & (F.col(key) == stays["text_key"]), "left_semi")
        .select(*docs.columns)
    )
