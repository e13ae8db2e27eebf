"""Packing: exact round trip of the ids, gapless sequences, few of them."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdiff.llm import packing
from snapdiff.llm.packing import best_fit, pack_documents


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def check(pieces, texts, tokenizer, capacity):
    """Pieces give back each document's ids, and fill sequences without gaps."""
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert documents.keys() == texts.keys()
    for doc_id, text in texts.items():
        parts = sorted(documents[doc_id], key=lambda p: p.piece)
        assert [p.piece for p in parts] == list(range(len(parts)))
        assert [p.start for p in parts] == list(np.cumsum([0] + [p.length for p in parts[:-1]]))
        ids = b"".join(bytes(p.ids) for p in parts)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert len(parts) == 1 or all(p.length == capacity for p in parts[1:])
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize(("partitions", "group"), [(1, 1 << 17), (20, 1 << 17), (3, 7)])
def test_documents_come_back_and_sequences_are_full(spark, tokenizer, tokenizer_dir, monkeypatch, partitions, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    pick = random.Random(3)
    words = ["the", "Straße", "été", "x1", "don't", "\n\n", " ", "日本", " ", "--", "\t"]
    texts = {i: " ".join(pick.choices(words, k=pick.choice((0, 1, 5, 20, 60, 300)))) for i in range(200)}
    texts |= {1000: None, 1001: "", 1002: "word " * 2000, 1003: " " * 30_000, 1004: "<|endoftext|>", 1005: "a <|endoftext|> b", 1006: "a  <|endoftext|>b<|endoftext|>\n c", 1007: "x" * 30_000 + "<|endoftext|>"}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, length int").repartition(partitions)
    pieces = pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k"), capacity=128).collect()
    used = check(pieces, texts, tokenizer, 128)
    fewest = -(-sum(p.length for p in pieces) // 128)
    assert used <= fewest + max(2, 0.02 * fewest) + (partitions > 1) * partitions // 4


def test_repeated_rows_null_ids_and_an_empty_table(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    pieces = pack_documents(docs, path)
    assert pieces.groupBy("doc_id").count().orderBy("doc_id").collect() == [(None, 1), (1, 2)]
    assert pieces.agg(F.count_distinct("sequence_id")).first()[0] <= 2
    assert pack_documents(docs.limit(0), path).count() == 0


def test_best_fit_takes_the_fullest_bin_that_has_room():
    bins, offsets = best_fit(np.array([3, 6, 7, 4, 10, 1]), 10)
    assert bins[2] == bins[0] and offsets[0] == 7
    assert bins[1] == bins[3] and offsets[3] == 6
    assert len(set(bins.tolist())) == 4
