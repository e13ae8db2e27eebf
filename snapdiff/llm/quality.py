"""Document quality by votes of the most similar labelled documents.

Labelled documents are turned into latent-semantic vectors: term weights projected on
the leading directions of the term-by-document matrix. The terms are pairs of
neighbouring bytes, which tell languages, casing, markup and junk apart in any script,
and the repetition of words. Every document is then compared with all labelled vectors
in blocks, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.names import qcol
from snapdiff.llm.texts import row_blocks, word_spans, words_as_array

#: Hashed pairs of neighbouring bytes; one more term holds the repetition of words.
PAIR_TERMS = 1024

#: Weight of the repetition term against all byte pairs together.
REPETITION_WEIGHT = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Labelled vectors of unit length and how to make more of them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    power: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text, the weighted share of label 1 among its nearest labelled texts.

        A text without terms is like no other and gets the share of label 1 among all
        labelled texts. Without any labelled text there is nothing to hold against a
        document, and the score is 1.
        """
        if not len(self.labels):
            return np.ones(len(texts))
        out = np.full(len(texts), self.labels.mean())
        near = min(self.neighbours, len(self.labels))
        for row, terms in term_blocks(texts):
            vectors = unit(terms @ self.projection)
            cosine = vectors @ self.vectors.T
            nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.take_along_axis(cosine, nearest, axis=1).clip(0).astype(np.float64) ** self.power
            total = weight.sum(axis=1)
            voted = np.flatnonzero(total > 0)
            out[row + voted] = ((weight * self.labels[nearest]).sum(axis=1)[voted] / total[voted]).clip(0, 1)
        return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def term_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of term weights, one row per text, with the first row's place."""
    for row, offsets, data in row_blocks(texts, max_bytes=1 << 20, max_rows=512):
        rows = len(offsets) - 1
        terms = np.zeros((rows, PAIR_TERMS + 1), dtype=np.float32)
        if len(data):
            owner = np.repeat(np.arange(rows), np.diff(offsets))
            inside = owner[:-1] == owner[1:]
            pair = (data[:-1].astype(np.int64) * 257 + data[1:]) * 2654435761 >> 8
            counts = np.bincount((owner[:-1] * PAIR_TERMS + pair % PAIR_TERMS)[inside], minlength=rows * PAIR_TERMS)
            terms[:, :PAIR_TERMS] = np.sqrt(counts.reshape(rows, -1) / np.maximum(np.diff(offsets) - 1, 1)[:, None])
            starts, ends, bounds = word_spans(data, offsets)
            word = words_as_array(data, starts, ends).dictionary_encode().indices.to_numpy()
            again = np.concatenate(([False], word[1:] == word[:-1])) if len(word) else np.zeros(0, bool)
            again[bounds[:-1][bounds[:-1] < bounds[1:]]] = False
            repeats = np.diff(np.concatenate(([0], np.cumsum(again)))[bounds])
            # A few words prove little, so the share is drawn towards zero in short texts.
            terms[:, PAIR_TERMS] = REPETITION_WEIGHT * np.sqrt(repeats / (np.diff(bounds) + 10))
        yield row, terms


def fit_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    max_examples: int = 6000, dimensions: int = 32, neighbours: int = 8, power: float = 4.0,
) -> QualityModel:
    """Learn from at most ``max_examples`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1; rows with other values or without
    an id are ignored, and an id labelled both ways is too). Where several documents
    carry one id, the smallest text stands for it. The bound on examples also bounds
    what is sent to every executor.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other").join(docs.select(F.col(doc_id).alias("id")), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id").limit(max_examples).select("id", "label")
    )
    examples = (
        docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("label").cast("int").alias("label"), F.min("text").alias("text"))
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, terms in term_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).slice(row, len(terms)) for name in ("id", "label")] + [pa.array(list(map(bytes, terms)), pa.binary())],
                    ["id", "label", "terms"],
                )

    schema = T.StructType([examples.schema["id"], T.StructField("label", T.IntegerType()), T.StructField("terms", T.BinaryType())])
    rows = examples.mapInArrow(compute, schema).toArrow().sort_by("id")
    targets = rows.column("label").to_numpy().astype(np.float64)
    if not len(targets):
        return QualityModel(np.zeros((PAIR_TERMS + 1, 1), np.float32), np.zeros((0, 1), np.float32), targets, neighbours, power)
    terms = np.frombuffer(rows.column("terms").combine_chunks().buffers()[2], np.float32)[: len(targets) * (PAIR_TERMS + 1)].reshape(len(targets), -1)
    rarity = (np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 0.3).astype(np.float32)
    rarity[PAIR_TERMS] = 1
    weighted = unit(terms * rarity)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * directions[:, -dimensions:]).astype(np.float32)
    return QualityModel(projection, unit(terms @ projection), targets, neighbours, power)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1: how likely each whole text is labelled 1.

    A column already called ``score`` is replaced. Null texts count as empty.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn(score, compute(qcol(text)))
