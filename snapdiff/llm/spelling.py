"""Grouping spelling variants: words one letter apart, each led to its commonest form.

Words are cut into grams of variable length: from every place, the shortest piece that few
words have. A change of one letter can only affect the grams around it, at most so many in
each word. So two near words have one of their rarest grams in common when each is listed
under one more than can be affected, and among the words of one list those with more other
grams than that are no candidates. What is left is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.texts import LOWER, row_blocks, word_spans, words_as_array
from snapdiff.sources.snapshots import scratch_root

#: ASCII letters; the letters from U+00C0 to U+00FF are the byte C3 and one more.
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3]] = True

#: Words counted at a time.
CHUNK = 1 << 20

#: A gram is extended while it makes up more than this share of all grams, so at most the
#: inverse of it are known by name for each length, whatever the size of the vocabulary.
FREQUENT = 1e-5


def count_words(docs: DataFrame, text: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words of all texts: runs of Latin letters up to U+00FF, A-Z in lower case.

    Shorter and rarer words are left out. A null text has no words.
    """

    def summed(held: list[pa.StructArray]) -> pa.RecordBatch:
        words = pa.chunked_array([x.field("values") for x in held])
        table = pa.table({"word": words, "n": pa.chunked_array([x.field("counts") for x in held])}).group_by("word").aggregate([("n", "sum")])
        return table.select(["word", "n_sum"]).rename_columns(["word", "n"]).combine_chunks().to_batches()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.StructArray] = []
        for batch in batches:
            for _, offsets, data in row_blocks(batch.column(0)):
                inside = LETTER[data]
                inside[1:] |= data[:-1] == 0xC3
                starts, ends, _ = word_spans(data := np.where(inside, LOWER[data], np.uint8(0x20)), offsets)
                long = ends - starts >= min_chars
                found = words_as_array(data, starts[long], ends[long]).value_counts()
                held.append(found.filter(pc.greater_equal(pc.utf8_length(found.field("values")), min_chars)))
                if sum(map(len, held)) >= CHUNK:
                    yield summed(held)
                    held = []
        if sum(map(len, held)):
            yield summed(held)

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Grams:
    """The grams of some words by length, as hashes, from every place but the last."""

    def __init__(self, words: list[str], longest: int) -> None:
        # Words stand between marks, which tell their first and last grams from inner ones.
        codes = np.frombuffer("".join(f"\x01{w}\x02" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.first = np.cumsum(size) - size
        self.left = np.repeat(self.first + size, size) - np.arange(len(codes))  # letters up to the end
        self.word = np.repeat(np.arange(len(words)), size)
        self.of_length, gram = {}, np.zeros(len(codes), np.uint64)
        for length in range(1, longest + 1):
            gram[: len(codes) - length + 1] ^= codes[length - 1 :]
            gram *= np.uint64(0x9E3779B97F4A7C15)
            gram ^= gram >> np.uint64(29)
            if length > 1:
                self.of_length[length] = gram.copy()

    def cut(self, names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gram and its length at every place; grams in ``names`` are extended if they can be."""
        gram, size, growing = self.of_length[2].copy(), np.full(len(self.word), 2), self.left >= 2
        for length in [*self.of_length][1:]:
            growing &= (self.left >= length) & (frequency(gram, names, counts) > 0)
            gram[growing], size[growing] = self.of_length[length][growing], length
        return gram, size

    def postings(self, names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """For each word: how many grams one change can affect, a bit for each gram, and those it is listed under."""
        gram, size = self.cut(names, counts)
        at = np.flatnonzero(self.left >= 2)
        ends = np.bincount(at + size[at], minlength=len(self.word) + 1)[:-1]
        affected = np.maximum.reduceat(np.cumsum((self.left >= 2) - ends), self.first)

        gram, word = gram[at], self.word[at]
        order = np.lexsort((gram, word))
        new = np.append(True, (np.diff(word[order]) != 0) | (np.diff(gram[order]) != 0))
        again = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]  # a word's second gram of a kind is one of its own
        often, gram, word = frequency(gram[order], names, counts), gram[order] + again.astype(np.uint64), word[order]
        first = np.searchsorted(word, np.arange(len(self.first)))
        bits = np.bitwise_or.reduceat(np.uint64(1) << (gram >> np.uint64(58)), first)
        rarest = np.lexsort((gram, often, word))
        listed = rarest[np.arange(len(word)) - first[word] <= affected[word]]
        return affected, bits, np.split(gram[listed], np.searchsorted(word[listed], np.arange(1, len(first))))


def frequency(grams: np.ndarray, names: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of ``grams`` in a sorted dictionary, 0 for those it lacks."""
    if not len(names):
        return np.zeros(len(grams), dtype=np.int64)
    at = np.searchsorted(names, grams).clip(max=len(names) - 1)
    return np.where(names[at] == grams, counts[at], 0)


def frequent_grams(words: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams that many words have, sorted, and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = Grams(batch.column(0).to_pylist(), longest)
            found = np.concatenate([gram[grams.left >= length] for length, gram in grams.of_length.items()])
            names, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["gram", "n"])

    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    counted = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > max(total * FREQUENT, 16)).toArrow()
    names = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    return names[order], found["n"].to_numpy()[order]


def near_words(words: DataFrame, longest: int) -> DataFrame:
    """Pairs of words (``a``, ``b``, with counts ``a_n``, ``b_n``) that one inserted, deleted or replaced letter parts.

    No word may be shorter than ``longest``, the length of the longest grams.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                affected, bits, listed = Grams(batch.column("word").to_pylist(), longest).postings(*dictionary.value)
                lists = pa.array([x.view(np.int64) for x in listed], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(affected), pa.array(bits.view(np.int64)), lists], ["word", "n", "affected", "bits", "grams"])

    entries = words.select("word", "n").mapInArrow(cut, "word string, n long, affected long, bits long, grams array<long>").checkpoint()
    listed = entries.select("word", "n", "affected", "bits", F.length("word").alias("size"), F.explode("grams").alias("gram"))
    a = listed.select(*(F.col(c).alias(f"a_{c}") for c in listed.columns))
    b = listed.select(*(F.col(c).alias(f"b_{c}") for c in listed.columns), F.explode(F.array("size", F.col("size") - 1)).alias("beside"))

    def few_others(one: str, other: str) -> Column:
        return F.bit_count(F.col(f"{one}_bits").bitwiseAND(F.bitwise_not(f"{other}_bits"))) <= F.col(f"{one}_affected")

    near = (
        (F.col("a_gram") == F.col("b_gram")) & (F.col("a_size") == F.col("beside")) & few_others("a", "b") & few_others("b", "a")
        & ((F.col("a_size") < F.col("b_size")) | (F.col("a_word") < F.col("b_word"))) & (F.levenshtein("a_word", "b_word", 1) == 1)
    )
    return a.join(b, near).select(F.col("a_word").alias("a"), "a_n", F.col("b_word").alias("b"), "b_n").distinct()


def spelling_variants(words: DataFrame, min_chars: int = 5, ratio: float = 2) -> DataFrame:
    """The commoner form of every ``word``, given how often (``n``) each occurs.

    Words are near if one inserted, deleted or replaced character parts them. A word's
    ``form`` is its commonest near word (of equals, the first in code-point order) if that
    is at least ``ratio`` times as common, else null; ``form_n`` is its count, ``n_near``
    the number of near words, and ``root`` where forms lead in the end, the word itself if
    it has none. ``min_chars`` is at least 2; shorter words and nulls are left out. Counts
    of repeated words are added up, and a null count is 0.
    """
    if min_chars < 2 or ratio <= 1:
        raise ValueError("min_chars must be at least 2 and ratio more than 1")
    scratch_root(words.sparkSession)
    words = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).checkpoint()
    near = near_words(words, min(min_chars, 5))
    beside = lambda one, other: F.struct(F.col(one).alias("word"), (-F.col(f"{other}_n")).alias("less"), F.col(other).alias("near"))
    both = near.select(F.inline(F.array(beside("a", "b"), beside("b", "a"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    chosen = (F.col("n_near") > 0) & (-F.col("best.less") >= ratio * F.col("n")) & (F.col("best.less") < 0)
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    # Each pass doubles the steps that a word has gone; counts rise with each step, so there are few.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("via", "end")
        if roots.join(onward, roots["root"] == onward["via"], "left_semi").isEmpty():
            break
        roots = roots.join(onward, roots["root"] == onward["via"], "left").select("word", F.coalesce("end", "root").alias("root")).checkpoint()
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
