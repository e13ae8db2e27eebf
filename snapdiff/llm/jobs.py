"""The operators applied to a folder of tables; each job takes ``(spark, folder)``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.chat import format_conversations
from snapdiff.llm.classes import fit_classes, score_texts
from snapdiff.llm.forest import near_vectors
from snapdiff.llm.licenses import scan_licenses
from snapdiff.llm.lines import drop_repeated_lines
from snapdiff.llm.mixing import mix_sources, word_count
from snapdiff.llm.nearest import nearest_vectors
from snapdiff.llm.packing import as_bytes, pack_documents
from snapdiff.llm.quality import fit_quality, score_quality
from snapdiff.llm.simhash import simhash_groups

#: Documents that score less are rejected.
QUALITY_THRESHOLD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def in_fold(doc_id: str, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to a held-out fold, by a checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed to flatter source weights, as ids with their block and rank."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix_copy", "mix_block", "mix_rank", word_count("text").alias("tokens"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~in_fold("doc_id", 4))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", 4).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def ids_checksum(ids) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(as_bytes(ids))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens, with a checksum of its ids."""
    return pack_documents(
        table(spark, folder, "documents"), vocabulary_path(), capacity=1024, end=2,
        content=ids_checksum, content_field=T.StructField("ids_crc32", T.LongType()),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def class_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from those outside the held-out fold."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), in_fold("doc_id", 7)
    model, words = fit_classes(docs.where(~held_out))
    return score_texts(docs, (model, words)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of all conversations with its repair and its rendered fragment."""
    return format_conversations(table(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about its licence."""
    found = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicates of the same label: how many, their group, and the one to keep."""
    return near_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def neighbours_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of those whose id is divisible by 50, among all."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def lines_kept_once(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others repeat them, with a checksum of the text it keeps."""
    thinned = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return thinned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
