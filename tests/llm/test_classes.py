"""Class n-gram scores: plain unigram arithmetic, a proper distribution, held-out gain."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm.classes import exchange, fit_classes, score_texts, word_classes


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("lexicon", [500_000, 30, 0])
def test_counts_and_unigram_scores_match_plain_arithmetic(spark, lexicon):
    words = [f"w{i}É" for i in range(40)]
    train = [(i, " ".join(words[j % 40] for j in range(i, i * 3))) for i in range(30)] + [(30, None), (30, "")]
    held = [(100, "W1É\tnew w2É  new unseen\n"), (100, "w3É"), (None, None), (102, ""), (103, "zz " * 100_000)]
    make = lambda rows: spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, score int, word string")
    count = Counter(t for _, text in train for t in tokens(text))
    total = sum(count.values())
    found = score_texts(make(train + held), fit_classes(make(train), lexicon=lexicon))
    assert found.columns == ["doc_id", "word", "n_tokens", "n_known", "base_score", "score"]
    expected = sorted(
        (len(x := tokens(text)), sum(count[t] > 0 for t in x), round(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in x), 6))
        for _, text in train + held
    )
    rows = found.collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_the_words_that_can_follow_have_probability_one_together(spark):
    train = spark.createDataFrame([("a b a c a b",), ("b a b a d",)], "text string")
    model, words = fitted = fit_classes(train, classes=4)
    home, end = {r["word"]: r["class"] for r in word_classes(words).collect()}, 3
    assert home.keys() == set("abcd") and end not in home.values()
    # A text of one word, less the part of its end, leaves the probability of the word after a start.
    scores = {r.t: r.score for r in score_texts(spark.createDataFrame([(w, w) for w in [*"abcd", ""]], "t string, text string"), fitted).collect()}
    seen = sum(10 ** (scores[w] - model.transition[home[w], end]) for w in "abcd") + 10 ** scores[""]
    unseen = sum(10 ** (model.transition[end, k] + model.unseen[k]) for k in range(end))
    assert seen + unseen == pytest.approx(1, abs=1e-9)


def test_words_of_one_ending_are_told_apart_by_their_neighbours(spark):
    pick = np.random.default_rng(5)
    frequent, rare = [str(i) for i in range(8)], [f"{i}xyz" for i in range(40)]
    texts = [" ".join(side + pick.choice(frequent if pick.random() < 0.7 else rare) for _ in range(60)) for side in "lr" for _ in range(60)]
    _, words = fit_classes(spark.createDataFrame([(t,) for t in texts], "text string"), classes=3, lexicon=16)
    home = {r["word"]: r["class"] for r in word_classes(words).collect()}
    left, right = ({k for word, k in home.items() if word[0] == side and word.endswith("xyz")} for side in "lr")
    assert len(left) == len(right) == 1 and left != right


def likelihood(pairs, home):
    member = np.eye(home.max() + 1)[home]
    joint = member.T @ pairs @ member
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return f(joint) - f(joint.sum(axis=0)) - f(joint.sum(axis=1))


def test_exchange_ends_where_no_single_move_gains():
    pick = np.random.default_rng(1)
    pairs = np.zeros((31, 31), dtype=np.int64)
    for a in pick.integers(30, size=6000):  # each third is followed by the next one
        pairs[a, (a // 10 * 10 + 10) % 30 + pick.integers(10)] += 1
    pairs[30, :30] = pairs[:30, 30] = 3
    home = exchange(pairs, 5, 20)
    assert home[30] == 4 and (home[:30] < 4).all()
    best = likelihood(pairs, home)
    for unit in range(30):
        for other in range(4):
            moved = home.copy()
            moved[unit] = other
            assert likelihood(pairs, moved) <= best + 1e-6
    assert best > likelihood(pairs, np.append(np.arange(30) % 4, 4)) + 1000


def test_held_out_texts_are_likelier_than_under_unigrams(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs.where(held), fit_classes(docs.where(~held)))
    total = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert total.score > 0.96 * total.base


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    fitted = fit_classes(none)
    assert score_texts(none, fitted).count() == 0
    assert math.isfinite(score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), fitted).first().score)


def test_scores_match_a_plain_class_model(spark):
    pick = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in pick.zipf(1.5, size) % 90) for size in pick.integers(0, 60, 50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    model, words = fitted = fit_classes(docs, classes=6)
    rows = word_classes(words).collect()
    home, count = {r["word"]: r["class"] for r in rows} | {None: 5}, Counter(t for text in texts for t in tokens(text))
    assert {r["word"]: r["n"] for r in rows} | {None: len(texts)} == count
    pairs = Counter((home[a], home[b]) for text in texts for a, b in zip([None, *tokens(text)], tokens(text)))
    into, out = Counter(), Counter()
    for (a, b), n in pairs.items():
        into[b] += n
        out[a] += n

    def probability(before, word):
        a, b = home[before], home[word]
        share = (into[b] + 1) / (sum(count.values()) + 6)
        of_class = 1 if word is None else (count[word] + 1) / (1 + sum(count[w] + 1 for w in home if home[w] == b))
        return (pairs[a, b] + 5 * share) / (out[a] + 5) * of_class

    expected = [sum(math.log10(probability(a, b)) for a, b in zip([None, *tokens(text)], tokens(text))) for text in texts]
    found = [r.score for r in score_texts(docs, fitted).collect()]
    assert sorted(found) == pytest.approx(sorted(expected), abs=1e-8)
