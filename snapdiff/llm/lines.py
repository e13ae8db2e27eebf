"""Dropping lines that many documents repeat, such as menus, notices and signatures.

Two Bloom filters over all long lines tell which were seen at all and which a second
time. Only lines that the second filter knows are looked at again: these suspects are
counted exactly, and each line that enough documents hold stays in one of them.

The filters have a fixed length, so what every executor gets of them is bounded. Beyond
some hundred million different lines they let more lines through, which costs shuffling
but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from snapdiff.functions.names import fresh_names, qcol
from snapdiff.sources.snapshots import scratch_root

#: Bits of the segments in which filters are put together.
SEGMENT_BITS = 1 << 20

#: Lines that a task adds to the filters at a time.
CHUNK = 1 << 20

BLANKS = b" \t\n\v\f\r"


def line_keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """What each line is compared by: trimmed, with A-Z in lower case; None for short lines."""
    lines = [line.strip(BLANKS) for line in (text or b"").lower().split(b"\n")]
    long = lambda line: len(line) >= min_chars and (line.isascii() or len(line.decode(errors="replace")) >= min_chars)
    return [line if long(line) else None for line in lines]


def line_digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def filter_places(keys: list[bytes], bits: int) -> np.ndarray:
    """The two places of every key in a filter of so many bits, a row per key."""
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack((hashes % np.uint64(bits), (hashes >> np.uint64(32)) % np.uint64(bits)), axis=1).astype(np.int64)


def seen_twice(texts: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """The filter of lines that more than one row of ``texts`` holds, eight bits to a byte.

    Tasks report the places they filled once and more than once, and a place filled by
    two tasks counts as filled twice.
    """

    def report(keys: list[bytes]) -> pa.RecordBatch:
        places, times = np.unique(filter_places(keys, filter_bits), return_counts=True)
        segments, first = np.unique(places // SEGMENT_BITS, return_index=True)
        inner, again = (places % SEGMENT_BITS).astype(np.uint32), times > 1
        bounds = zip(first.tolist(), [*first[1:].tolist(), len(places)], strict=True)
        parts = [(inner[a:b].tobytes(), inner[a:b][again[a:b]].tobytes()) for a, b in bounds]
        return pa.RecordBatch.from_arrays([pa.array(segments), *(pa.array(x, pa.binary()) for x in zip(*parts, strict=True))], ["segment", "once", "twice"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held.extend(set(line_keys(text.as_py(), min_chars)) - {None})
                if len(held) >= CHUNK:
                    yield report(held)
                    held = []
        if held:
            yield report(held)

    def merge(segment: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, SEGMENT_BITS), dtype=bool)
        for batch in batches:
            for filled, again in zip(batch.column("once"), batch.column("twice"), strict=True):
                places = np.frombuffer(filled.as_py(), np.uint32)
                twice[places[once[places]]] = True
                once[places] = True
                twice[np.frombuffer(again.as_py(), np.uint32)] = True
        yield pa.RecordBatch.from_arrays([pa.array([segment[0].as_py()]), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["segment", "bits"])

    filled = texts.mapInArrow(fill, "segment long, once binary, twice binary")
    merged = filled.groupBy("segment").applyInArrow(merge, "segment long, bits binary").toArrow()
    out = np.zeros((-(-filter_bits // SEGMENT_BITS), SEGMENT_BITS // 8), dtype=np.uint8)
    for segment, bits in zip(merged["segment"].to_pylist(), merged["bits"], strict=True):
        out[segment] = np.frombuffer(bits.as_py(), np.uint8)
    return out.ravel()


def suspected_lines(texts: DataFrame, seen: np.ndarray, min_chars: int, filter_bits: int) -> DataFrame:
    """The digest (``line``) of each line that ``seen`` knows, once per row, with the row's other columns.

    The text comes first in ``texts``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(seen)
    kept = texts.schema.fields[1:]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(0).cast(pa.binary())):
                found = set(line_keys(text.as_py(), min_chars)) - {None}
                rows.extend([row] * len(found))
                keys.extend(found)
            places = filter_places(keys, filter_bits)
            passed = np.flatnonzero((known[places >> 3] >> (7 - (places & 7)) & 1).all(axis=1)).tolist()
            others = batch.select(range(1, batch.num_columns)).take(pa.array([rows[i] for i in passed], pa.int64()))
            yield pa.RecordBatch.from_arrays([*others.columns, pa.array([line_digest(keys[i]) for i in passed], pa.binary())], [*others.schema.names, "line"])

    return texts.mapInArrow(find, T.StructType([*kept, T.StructField("line", T.BinaryType())]))


def without_lines(texts: pa.Array, dropped: pa.Array, min_chars: int) -> pa.Array:
    """Each text without its lines of the given digests, and how many those were. Null for a null text."""
    out = []
    for text, digests in zip(texts.cast(pa.binary()), dropped, strict=True):
        if (text := text.as_py()) is None:
            out.append(None)
            continue
        gone = set(digests.as_py())
        lines = text.split(b"\n")
        stays = [line for line, key in zip(lines, line_keys(text, min_chars), strict=True) if key is None or line_digest(key) not in gone]
        out.append({"text": b"\n".join(stays), "dropped": len(lines) - len(stays)})
    made = pa.array(out, pa.struct({"text": pa.binary(), "dropped": pa.int64()}))
    return made.cast(pa.struct({"text": pa.string(), "dropped": pa.int64()}))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, filter_bits: int = 1 << 28) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them hold, except in one document.

    Lines are compared trimmed of ASCII white space and with A-Z in lower case; shorter
    ones than ``min_chars`` characters always stay. A repeated line stays in the document
    with the largest id (a null id is smaller than any other; among equal ids, one text
    keeps it), wherever it occurs there. ``n_lines`` counts the lines there were,
    ``n_dropped`` those that went; columns of these names are replaced. A null text stays
    null and, like an empty one, has one empty line. Rows count as documents of their own
    even if they repeat; whole copies of a row are treated alike. ``filter_bits`` is the
    length of each filter; the results don't depend on it.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2: a line has to be seen again to be dropped")
    scratch_root(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    text_key, gone, thinned = fresh_names(["_text_key", "_gone", "_thinned"], docs.columns)
    texts = docs.select(qcol(text).alias("text"), qcol(doc_id).alias("id"), F.xxhash64(qcol(text)).alias("key"))
    suspects = suspected_lines(texts, seen_twice(texts.select("text"), min_chars, filter_bits), min_chars, filter_bits).checkpoint()
    holder = F.struct("id", "key")
    repeated = suspects.groupBy("line").agg(F.count("*").alias("docs"), F.max(holder).alias("stays")).where(F.col("docs") >= min_docs).select("line", "stays").checkpoint()
    dropped = suspects.join(repeated, "line").where(~holder.eqNullSafe(F.col("stays"))).groupBy("id", "key").agg(F.collect_set("line").alias(gone))

    @F.arrow_udf("text string, dropped long")
    def thin(texts: pa.Array, digests: pa.Array) -> pa.Array:
        return without_lines(texts, digests, min_chars)

    found = docs.withColumn(text_key, F.xxhash64(qcol(text))).join(
        dropped.select(F.col("id").alias(gone + "_id"), F.col("key").alias(gone + "_key"), gone),
        qcol(doc_id).eqNullSafe(F.col(gone + "_id")) & (F.col(text_key) == F.col(gone + "_key")), "left",
    )
    # Python only gets the texts that lose lines.
    found = found.withColumn(thinned, thin(F.when(F.col(gone).isNotNull(), qcol(text)), gone))
    return found.select(
        *(F.when(F.col(gone).isNull(), qcol(c)).otherwise(F.col(thinned)["text"]).alias(c) if c == text else qcol(c) for c in docs.columns),
        F.size(F.split(F.coalesce(qcol(text), F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.col(thinned)["dropped"], F.lit(0)).cast("long").alias("n_dropped"),
    )
