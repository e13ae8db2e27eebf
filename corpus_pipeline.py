"""Prepare documents for training: drop poor ones and near-duplicates, mix sources, pack.

Each stage takes ``(spark, docs, folder)`` and gets what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.names import fresh_name, fresh_names, qcol
from snapdiff.llm.jobs import QUALITY_THRESHOLD, in_fold, table, vocabulary_path
from snapdiff.llm.mixing import mix_sources
from snapdiff.llm.packing import pack_documents
from snapdiff.llm.quality import fit_quality, score_quality
from snapdiff.llm.simhash import drop_near_duplicates
from snapdiff.sources.snapshots import new_work_dir

#: Most bytes of texts that a Python worker gets at a time.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, for the rest of the session.

    Spark's own bound is 64 MB. An executor holds a batch several times for each of its
    tasks: in the buffer it grows in, on its way and in the worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that labelled documents like them speak for; one fold of labels is left for evaluation."""
    bound_batches(spark)
    model = fit_quality(docs, table(spark, folder, "labels").where(~in_fold("doc_id", 4)))
    score = fresh_name("_quality", docs.columns)
    return score_quality(docs, model, score=score).where(F.col(score) >= QUALITY_THRESHOLD).select(*map(qcol, docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the order of the mixture.

    So whatever reads on from the start gets every source at its weight.
    """
    held = fresh_names([f"_{i}" for i in range(len(docs.columns))], docs.columns)
    names = {"doc_id": "doc_id", "source": "source", "text": "text"} | {c: h for c, h in zip(docs.columns, held) if c not in ("doc_id", "source", "text")}
    order = ["mix_block", "mix_rank"]
    mixed = mix_sources(docs.select(*[qcol(c).alias(names[c]) for c in docs.columns]))
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*[F.col(names[c]).alias(c) for c in docs.columns])


def two_bytes(ids) -> bytes:
    """Token ids as little-endian unsigned 16-bit integers, enough for a vocabulary of 50,257."""
    return ids.astype("<u2").tobytes()


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of up to 1024 tokens, as pieces of documents with their ids in two bytes each."""
    bound_batches(spark)
    return pack_documents(docs, vocabulary_path(), capacity=1024, end=2, content=two_bytes, content_field=T.StructField("ids_uint16", T.BinaryType()))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", drop_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet below the checkpoint folder and read again."""
    docs, work = table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
