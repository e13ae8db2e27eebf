"""Class-based bigram scores of texts.

Exchange clustering assigns every trained word to a class so that a word's class says
most about the next one's. A text's probability is the product over its words of: the
class given the class before, and the word given its class. Both are smoothed and sum to
one, with room in each class for a word never seen.

The clustering starts from a small count matrix, in which the most frequent words are
units of their own and all others share a unit with the words of the same ending. From
there on every word moves by itself, to the class that suits the classes beside it.

Words, their classes and the texts stay distributed. Texts lie in blocks and words in
shards, by a hash of the word. In each pass a shard sends every block the classes of the
block's words, a byte each, and the block sends back which classes stand beside them. Only
counts of classes and of those units are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.texts import LOWER, row_blocks, word_spans, words_as_array
from snapdiff.sources.snapshots import scratch_root

#: Units at the start: frequent words, then word endings, then the end of a text.
WORDS, ENDINGS = 1024, 511
END = WORDS + ENDINGS

#: About how many words of blocks belong to a shard.
SHARD_USES = 1 << 17

#: Removes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` from a checkpoint; what was shuffled to make them is removed at once, not when the driver collects garbage."""
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(FREE_SHUFFLES, before)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes behind their uncompressed size."""
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    """The reverse of :func:`pack`."""
    data = packed.as_buffer()
    size = int.from_bytes(data[:8].to_pybytes(), "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd"), kind) if size else np.zeros(0, kind)


def pack_words(words: pa.StringArray) -> bytes:
    """Words as packed lengths and letters; Spark's own rows take several times the room."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int32)
    letters = np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]] if len(words) else np.zeros(0, np.uint8)
    return pack(np.concatenate((np.array([len(words)], np.int32).view(np.uint8), np.diff(ends).view(np.uint8), letters)))


def unpack_words(packed: pa.BinaryScalar) -> pa.StringArray:
    """The reverse of :func:`pack_words`."""
    data = unpack(packed, np.uint8)
    size = int(data[:4].view(np.int32)[0])
    ends = np.concatenate(([0], np.cumsum(data[4 : 4 + 4 * size].view(np.int32)))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), size, [None, pa.py_buffer(ends), pa.py_buffer(data[4 + 4 * size :])])


def word_codes(words: pa.StringArray) -> np.ndarray:
    """A 32-bit hash of each word; words are never empty."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data, lengths = np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]], np.diff(ends)
    first = ends[:-1] - ends[0]
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    code = np.add.reduceat((data + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(first, lengths)], first)
    return (code ^ code >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


def shard_bounds(words: pa.StringArray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that hold some of the ``words``, which lie in order of their codes, and where each one's begin and end."""
    shard = (word_codes(words) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(shard, prepend=-1))
    return shard[first], np.append(first, len(words))


def endings(words: pa.StringArray) -> np.ndarray:
    """The ending of each word as a number below :data:`ENDINGS`, from its last three bytes."""
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data, first, last = np.frombuffer(words.buffers()[2], np.uint8), ends[:-1], ends[1:] - 1
    at = lambda places: data[places].astype(np.int64)
    code = at(last) * 65_536 + at(np.maximum(last - 1, first)) * 256 + at(np.maximum(last - 2, first))
    return (code * 2_654_435_761 >> 12) % ENDINGS


def text_blocks(docs: DataFrame, text: str, kept: list[str]) -> DataFrame:
    """Lower-cased words of the texts in order, each text closed by an end, a block of texts per row.

    The ``distinct`` ``words`` are in order of their codes, and ``tokens`` are places among them. ``others``
    holds the ``kept`` columns of the block's rows as an Arrow stream.
    """
    at = docs.columns.index(text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in row_blocks(batch.column(at), max_bytes=4 << 20, max_rows=1 << 16):
                data = LOWER[data]
                starts, ends, bounds = word_spans(data, offsets)
                coded = words_as_array(data, starts, ends).dictionary_encode()
                size, order = len(coded.dictionary), np.argsort(word_codes(coded.dictionary), kind="stable")
                place = np.empty(size, np.int32)
                place[order] = np.arange(size, dtype=np.int32)
                tokens = np.insert(place[coded.indices.to_numpy()], bounds[1:], size)
                others = pa.BufferOutputStream()
                rows = batch.select(kept).slice(row, len(offsets) - 1)
                with pa.ipc.new_stream(others, rows.schema) as stream:
                    stream.write_batch(rows)
                words = pack_words(coded.dictionary.take(pa.array(order)))
                binary = [words, pack(tokens), pack((bounds + np.arange(len(bounds))).astype(np.int64)), others.getvalue().to_pybytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size]), *(pa.array([x], pa.binary()) for x in binary)], ["distinct", "words", "tokens", "bounds", "others"]
                )

    made = docs.mapInArrow(compute, "distinct long, words binary, tokens binary, bounds binary, others binary")
    return stored(made.withColumn("block", F.monotonically_increasing_id()))


def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """The rows of Arrow batches, one at a time."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in columns.items()}


def together(rows: DataFrame, key: str, then: str, *others: DataFrame) -> DataFrame:
    """All ``rows`` and ``others`` of a ``key`` one after another, those with the smallest ``then`` first."""
    for more in others:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows.repartition(key).sortWithinPartitions(key, then)


def number_words(blocks: DataFrame, shards: int) -> DataFrame:
    """The distinct words of each shard with their counts, and which of them each block holds.

    A row with ``block`` -1 has a shard's ``words`` and their counts ``n``. The other rows
    have, for a block and a shard, the ``places`` of the block's words among those.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_rows(batches):
            words, tokens = unpack_words(row["words"]), unpack(row["tokens"], np.int32)
            n = np.bincount(tokens, minlength=len(words) + 1)
            shard, bounds = shard_bounds(words, shards)
            parts = [(pack_words(words[a:b]), pack(n[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sent = [pa.array([part[i] for part in parts], pa.binary()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(np.full(len(shard), row["block"].as_py())), *sent], ["shard", "block", "words", "n"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(read_rows(batches), key=lambda row: row["shard"].as_py()):
            rows = list(rows)
            words = [unpack_words(row["words"]) for row in rows]
            coded = pa.concat_arrays(words).dictionary_encode()
            at, n = coded.indices.to_numpy(), np.concatenate([unpack(row["n"], np.int64) for row in rows])
            total = np.bincount(at, n, len(coded.dictionary)).astype(np.int64)
            ends = np.cumsum(list(map(len, words)))
            places = [None, *(pack(part.astype(np.int32)) for part in np.split(at, ends[:-1]))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard] * len(places)), pa.array([-1, *(row["block"].as_py() for row in rows)]), pa.array(places, pa.binary()),
                    pa.array([pack_words(coded.dictionary)] + [None] * len(rows), pa.binary()), pa.array([pack(total)] + [None] * len(rows), pa.binary()),
                ],
                ["shard", "block", "places", "words", "n"],
            )

    sent = blocks.select("block", "words", "tokens").mapInArrow(send, "shard long, block long, words binary, n binary")
    return stored(together(sent, "shard", "block").mapInArrow(number, "shard long, block long, places binary, words binary, n binary"))


def most_frequent(numbered: DataFrame, limit: int) -> pa.StringArray:
    """The ``limit`` most frequent words; of equal ones, the first in byte order."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_rows(batches):
            found = pa.table({"word": unpack_words(row["words"]), "n": unpack(row["n"], np.int64)})
            yield from found.take(pc.select_k_unstable(found, limit, [("n", "descending"), ("word", "ascending")])).combine_chunks().to_batches()

    if not limit:
        return pa.array([], pa.string())
    picked = numbered.where("block = -1").select("words", "n").mapInArrow(pick, "word string, n long")
    return picked.orderBy(F.desc("n"), "word").limit(limit).select("word").toArrow()["word"].combine_chunks().cast(pa.string())


def units(words: pa.StringArray, frequent: pa.StringArray) -> np.ndarray:
    """The unit of each word: its place among the frequent ones, else its ending."""
    place = pc.fill_null(pc.index_in(words, value_set=frequent), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.where(place >= 0, place, WORDS + endings(words))


def count_pairs(blocks: DataFrame, frequent: pa.StringArray) -> np.ndarray:
    """How often each unit follows each other one; a text's first word follows an end."""
    size = END + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, dtype=np.int64)
        for row in read_rows(batches):
            unit = np.append(units(unpack_words(row["words"]), frequent), END)[unpack(row["tokens"], np.int32)]
            pairs += np.bincount(np.concatenate(([END], unit[:-1])) * size + unit, minlength=size * size)
        rows = pairs.reshape(size, size)
        filled = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([rows[i].tobytes() for i in filled], pa.binary())], ["unit", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for row in batch.column("counts"):
                total += np.frombuffer(row.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["unit", "counts"])

    kind, out = "unit long, counts binary", np.zeros((size, size), dtype=np.int64)
    summed = blocks.select("words", "tokens").mapInArrow(count, kind).groupBy("unit").applyInArrow(add, kind).toArrow()
    for unit, row in zip(summed["unit"].to_pylist(), summed["counts"].to_pylist(), strict=True):
        out[unit] = np.frombuffer(row, np.int64)
    return out


def exchange(pairs: np.ndarray, classes: int, passes: int) -> np.ndarray:
    """Assign units to classes, moving one at a time to where the class bigrams gain most likelihood.

    The last unit keeps a class of its own.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    size, own = len(pairs), classes - 1
    n = pairs.astype(np.float64)
    order = np.argsort(-(n.sum(axis=0) + n.sum(axis=1)), kind="stable")
    home = np.zeros(size, dtype=np.int64)
    home[order] = np.arange(size) % own
    home[-1] = own
    member = np.eye(classes)[home]
    joint = member.T @ n @ member
    for _ in range(passes):
        moved = 0
        for u in order:
            if u == size - 1 or not (n[u].any() or n[:, u].any()):
                continue
            old, same = home[u], n[u, u]
            after, before = np.bincount(home, n[u], classes), np.bincount(home, n[:, u], classes)
            after[old] -= same
            before[old] -= same
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= same
            gain = (f(joint + after) - f(joint)).sum(axis=1) + (f(joint.T + before) - f(joint.T)).sum(axis=1)
            own_cell = np.diagonal(joint)
            gain += f(own_cell + after + before + same) - f(own_cell + after) - f(own_cell + before) + f(own_cell)
            for side, added in ((joint.sum(axis=1) + before, after.sum() + same), (joint.sum(axis=0) + after, before.sum() + same)):
                gain -= f(side + added) - f(side)
            gain[own] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += same
            home[u] = new
            moved += new != old
        if not moved:
            break
    return home


def first_classes(numbered: DataFrame, frequent: pa.StringArray, home: np.ndarray) -> DataFrame:
    """The classes that the units of words have, as :func:`move_words` returns them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_rows(batches):
            if row["block"].as_py() == -1:
                own = home[units(unpack_words(row["words"]), frequent)].astype(np.uint8)
            yield _classes_row(row, own)

    return stored(together(numbered.drop("n"), "shard", "block").mapInArrow(assign, CLASSES))


#: Classes of a shard's words, all of them (``block`` -1) or those in one block.
CLASSES = "shard long, block long, classes binary"


def _classes_row(row: dict[str, pa.Scalar], own: np.ndarray) -> pa.RecordBatch:
    """The classes of a row of :func:`number_words`, where ``own`` has those of its whole shard."""
    asked = own if row["block"].as_py() == -1 else own[unpack(row["places"], np.int32)]
    return pa.RecordBatch.from_arrays([pa.array([row[x].as_py()]) for x in ("shard", "block")] + [pa.array([pack(asked)], pa.binary())], ["shard", "block", "classes"])


def neighbours(blocks: DataFrame, home: DataFrame, classes: int) -> DataFrame:
    """How often each class stands before and after each word of a block.

    A row is for the words of one block and shard, in order: how many ``cells`` each has,
    and the cells with their counts ``n``. A cell is a class, with ``classes`` more if it
    stands after the word. Rows without a shard have the counts of all pairs of classes,
    as ``pairs``.
    """
    size, end = 2 * classes, classes - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint = np.zeros(classes * classes, np.int64)
        names = ["shard", "block", "lengths", "cells", "n", "pairs"]
        for block, rows in groupby(read_rows(batches), key=lambda row: row["block"].as_py()):
            tokens, *parts = rows
            tokens, sent = unpack(tokens["tokens"], np.int32), [unpack(row["classes"], np.uint8) for row in parts]
            kind = np.concatenate([*sent, np.array([end], np.uint8)]).astype(np.int64)
            seen, inner = kind[tokens], np.flatnonzero(tokens < len(kind) - 1)
            before = np.concatenate(([end], seen[:-1]))
            joint += np.bincount(before * classes + seen, minlength=classes * classes)
            if not parts:
                continue
            word = tokens[inner].astype(np.int64) * size
            keys, n = np.unique(np.concatenate((word + before[inner], word + classes + seen[inner + 1])), return_counts=True)
            lengths = np.bincount(keys // size, minlength=len(kind) - 1)
            ends = np.concatenate(([0], np.cumsum(lengths)))
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in sent])))
            columns = [[], [], []]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = slice(ends[a], ends[b])
                for column, values in zip(columns, (lengths[a:b].astype(np.uint16), (keys[own] % size).astype(np.uint16), n[own]), strict=True):
                    column.append(pack(values))
            shards = pa.array([row["shard"].as_py() for row in parts])
            yield pa.RecordBatch.from_arrays(
                [shards, pa.array([block] * len(parts)), *(pa.array(x, pa.binary()) for x in columns), pa.nulls(len(parts), pa.list_(pa.int64()))], names
            )
        nothing = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array([joint.tolist()])], names)

    texts = blocks.select("block", F.lit(-1).cast("long").alias("shard"), "tokens")
    kind = "shard long, block long, lengths binary, cells binary, n binary, pairs array<long>"
    return stored(together(texts, "block", "shard", home.where("block >= 0")).mapInArrow(count, kind))


def class_pairs(beside: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one; ends of texts have the last class."""
    joint = np.zeros(classes * classes)
    pairs = beside.where("shard is null").select(F.posexplode("pairs").alias("pair", "n"))
    summed = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    joint[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return joint.reshape(classes, classes)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(joint: np.ndarray) -> float:
    """The part of the log likelihood that depends on the classes."""
    return float(_f(joint).sum() - _f(joint.sum(axis=0)).sum() - _f(joint.sum(axis=1)).sum())


def best_classes(joint: np.ndarray, home: np.ndarray, word: np.ndarray, cell: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class where each word gains most likelihood while the others stay.

    ``word`` (ascending), ``cell`` and ``n`` say how often which class stands beside which word.
    """
    classes, best = len(joint), home.copy()
    rows, total = np.vstack((joint, joint.T)), joint.sum(axis=0)
    small = np.stack([_f(rows + k) - _f(rows) for k in range(9)])  # most words are rare
    bounds = np.searchsorted(word, np.arange(0, len(home) + 2048, 2048))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if a == b:
            continue
        w, c, k = word[a:b], cell[a:b], n[a:b]
        first = np.flatnonzero(np.diff(w, prepend=-1))
        old, each, at = home[w[first]], np.arange(b - a), np.arange(len(first))
        gain, many, own = small[np.minimum(k, 8), c], np.flatnonzero(k > 8), home[w]
        gain[many] = _f(rows[c[many]] + k[many, None]) - _f(rows[c[many]])
        gain[each, own] = _f(rows[c, own]) - _f(rows[c, own] - k)
        gain = np.add.reduceat(gain, first)
        times = np.add.reduceat(np.where(c < classes, k, 0), first)
        alone = _f(total + times[:, None]) - _f(total)
        alone[at, old] = _f(total[old]) - _f(total[old] - times)
        gain -= 2 * alone
        gain[:, -1] = -np.inf
        new = gain.argmax(axis=1)
        best[w[first]] = np.where(gain[at, new] > gain[at, old] + 1e-6, new, old)
    return best


def move_words(numbered: DataFrame, home: DataFrame, beside: DataFrame, joint: np.ndarray) -> DataFrame:
    """Every word's best class, for its shard and for each block that holds it."""
    size = 2 * len(joint)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(read_rows(batches), key=lambda row: row["shard"].as_py()):
            asked, keys, counts = [], [], []
            for row in rows:  # a block's places come before its counts
                if row["classes"].is_valid:
                    own = unpack(row["classes"], np.uint8).astype(np.int64)
                    asked.append(row)
                elif row["places"].is_valid:
                    places = unpack(row["places"], np.int32).astype(np.int64)
                    asked.append(row)
                else:
                    keys.append(np.repeat(places, unpack(row["lengths"], np.uint16)) * size + unpack(row["cells"], np.uint16))
                    counts.append(unpack(row["n"], np.int64))
            n = np.bincount(np.concatenate(keys), np.concatenate(counts), len(own) * size)
            filled = np.flatnonzero(n)
            own = best_classes(joint, own, filled // size, filled % size, n[filled].astype(np.int64)).astype(np.uint8)
            for row in asked:
                yield _classes_row(row, own)

    step = lambda rows, k: rows.withColumn("step", F.struct("block", F.lit(k).alias("k")))
    places = step(numbered.where("block >= 0").select("shard", "block", "places"), 0)
    counts = step(beside.where("shard is not null").drop("pairs"), 1)
    return stored(together(places, "shard", "step", counts, step(home.where("block = -1"), 0)).mapInArrow(move, CLASSES))


@dataclass
class ClassModel:
    """Everything needed to score a text but for the counts and classes of words."""

    texts: int
    tokens: int
    distinct: int
    #: Log10 probability of each class after each other one, and of a word seen no times in its class.
    transition: np.ndarray
    unseen: np.ndarray
    #: The class of unseen words by their ending: where most trained words of that ending are.
    by_ending: np.ndarray
    shards: int


def word_classes(lexicon: DataFrame) -> DataFrame:
    """The learned words as a row each: ``word``, its count ``n`` and its ``class``."""

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_rows(batches):
            columns = [unpack_words(row["words"]), pa.array(unpack(row["n"], np.int64)), pa.array(unpack(row["classes"], np.uint8).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "class"])

    return lexicon.mapInArrow(list_words, "word string, n long, class long")


def class_sizes(lexicon: DataFrame, classes: int) -> list:
    """Distinct ``words`` and their count ``n`` by ``ending`` and ``class``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_rows(batches):
            group = endings(unpack_words(row["words"])) * classes + unpack(row["classes"], np.uint8)
            words, n = np.bincount(group), np.bincount(group, unpack(row["n"], np.int64)).astype(np.int64)
            at = np.flatnonzero(words)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at // classes, at % classes, words[at], n[at])], ["ending", "class", "words", "n"])

    counted = lexicon.mapInArrow(count, "ending long, class long, words long, n long")
    return counted.groupBy("ending", "class").agg(F.sum("words").alias("words"), F.sum("n").alias("n")).collect()


def fit_classes(docs: DataFrame, text: str = "text", classes: int = 64, passes: int = 4, lexicon: int = WORDS) -> tuple[ClassModel, DataFrame]:
    """Learn from all ``docs``: the model, and the table of all words' counts and classes that scoring reads.

    ``lexicon`` frequent words, at most :data:`WORDS`, start as units of their own. Then
    every word moves once in each of the ``passes``, which end early when a pass gains
    nothing. There can be 256 ``classes``. :func:`word_classes` lists the table's words.
    """
    scratch_root(docs.sparkSession)
    blocks = text_blocks(docs.select(text), text, [])
    uses = blocks.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    shards = -(-uses // SHARD_USES) or 1
    numbered = number_words(blocks, shards)
    frequent = most_frequent(numbered, min(lexicon, WORDS))
    units_home = exchange(count_pairs(blocks, frequent), classes, passes)

    home = first_classes(numbered, frequent, units_home)
    beside = neighbours(blocks, home, classes)
    joint = class_pairs(beside, classes)
    for _ in range(passes):
        moved = move_words(numbered, home, beside, joint)
        beside = neighbours(blocks, moved, classes)
        after = class_pairs(beside, classes)
        if likelihood(after) <= likelihood(joint):
            break
        home, joint = moved, after

    overall = (joint.sum(axis=0) + 1) / (joint.sum() + classes)
    strength = 5.0
    transition = np.log10((joint + strength * overall) / (joint.sum(axis=1, keepdims=True) + strength))
    # A word has probability (n + 1) / (all of its class + the class's distinct words + 1 for unseen ones).
    room, by_ending = np.ones(classes), np.zeros((ENDINGS, classes))
    learned = numbered.where("block = -1").select("shard", "words", "n").join(home.where("block = -1").select("shard", "classes"), "shard")
    words, texts = 0, int(joint[:, -1].sum())
    for row in class_sizes(learned, classes):  # endings times classes at most
        room[row["class"]] += row["words"] + row["n"]
        by_ending[row["ending"], row["class"]] = row["words"]
        words += row["words"]
    return ClassModel(texts, int(joint.sum()), words + (texts > 0), transition, -np.log10(room), by_ending.argmax(axis=1), shards), learned


def look_up(blocks: DataFrame, model: ClassModel, learned: DataFrame) -> DataFrame:
    """Count and class of the words of each block, a row per shard; an unseen word counts 0 and has the class of its ending."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_rows(batches):
            words = unpack_words(row["words"])
            shard, bounds = shard_bounds(words, model.shards)
            block = pa.array(np.full(len(shard), row["block"].as_py()))
            parts = [pack_words(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(shard), block, pa.array(parts, pa.binary())], ["shard", "block", "words"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(read_rows(batches), key=lambda row: row["shard"].as_py()):
            known, n, own = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.uint8)
            for row in rows:
                words = unpack_words(row["words"])
                if row["block"].as_py() == -1:
                    known, n, own = words, unpack(row["n"], np.int64), unpack(row["classes"], np.uint8)
                    continue
                place = pc.fill_null(pc.index_in(words, value_set=known), len(known)).to_numpy(zero_copy_only=False)
                kind = np.append(own, np.uint8(0))[place]
                kind[place == len(known)] = model.by_ending[endings(words)][place == len(known)]
                found = [pa.array([pack(x)], pa.binary()) for x in (np.append(n, 0)[place], kind)]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"].as_py()]), pa.array([shard]), *found], ["block", "shard", "n", "classes"])

    asked = blocks.select("block", "words").mapInArrow(ask, "shard long, block long, words binary")
    known = learned.withColumn("block", F.lit(-1).cast("long"))
    return together(asked, "shard", "block", known).mapInArrow(answer, "block long, shard long, n binary, classes binary")


def score_texts(docs: DataFrame, fitted: tuple[ClassModel, DataFrame], text: str = "text") -> DataFrame:
    """``docs`` without the text, with the log10 probability of each whole text.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``base_score`` (add-one unigrams) and ``score`` (the class model); columns of these
    names are replaced. A null or empty text is its end alone. With nothing learned,
    every text still gets a finite score. Repeated rows are scored as often as they occur.
    """
    model, learned = fitted
    added = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]
    kept = [f for f in docs.schema.fields if f.name not in (text, *(name for name, _ in added))]
    schema = T.StructType([*kept, *(T.StructField(*x) for x in added)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(read_rows(batches), key=lambda row: row["block"].as_py()):
            block, *found = rows
            n = np.concatenate([*(unpack(row["n"], np.int64) for row in found), [model.texts]])
            kind = np.concatenate([*(unpack(row["classes"], np.uint8) for row in found), [len(model.unseen) - 1]]).astype(np.int64)
            others = pa.ipc.open_stream(block["others"].as_buffer()).read_next_batch()
            scores = _scores(model, unpack(block["tokens"], np.int32), unpack(block["bounds"], np.int64), n.astype(np.int64), kind)
            yield pa.RecordBatch.from_arrays([*others.columns, *scores], schema.fieldNames())

    blocks = text_blocks(docs, text, [f.name for f in kept])
    texts = blocks.drop("words").withColumn("shard", F.lit(-1).cast("long"))
    return together(texts, "block", "shard", look_up(blocks, model, learned)).mapInArrow(compute, schema)


def _scores(model: ClassModel, tokens: np.ndarray, bounds: np.ndarray, count: np.ndarray, kind: np.ndarray) -> list[pa.Array]:
    """The score columns of a block, from the count and class of each of its words and of an end."""
    log = np.log10(count + 1)
    word = log + model.unseen[kind]
    word[-1] = 0  # an end is alone in its class

    size, after = np.diff(bounds), kind[tokens]
    before = np.concatenate(([len(model.unseen) - 1], after[:-1]))
    of_row = lambda values: np.add.reduceat(values, bounds[:-1])
    return [
        pa.array(size), pa.array(of_row((count[tokens] > 0).astype(np.int64))),
        pa.array(of_row(log[tokens]) - size * np.log10(model.tokens + model.distinct + 1)),
        pa.array(of_row(model.transition[before, after] + word[tokens])),
    ]
