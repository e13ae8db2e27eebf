"""Spelling variants: near words, forms and roots of a plain version; word counts of a regular expression."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from snapdiff.llm import spelling
from snapdiff.llm.spelling import Grams, count_words, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio):
    beside = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, n, len(beside[w]), None if form[w] is None else counts[form[w]]))
    return sorted(out)


def vocabulary(letters, seed, size, shortest=5):
    pick = random.Random(seed)
    words = {"".join(pick.choices(letters, k=pick.randrange(shortest, 9))) for _ in range(size)}
    for w in sorted(words)[::2]:
        at = pick.randrange(len(w))
        words |= {w[:at] + pick.choice(letters) + w[at:], w[:at] + pick.choice(letters) + w[at + 1 :]}
    words |= {"a" * n for n in (5, 6, 7, 30, 31, 3000)} | {"ab" * 4, "ab" * 4 + "a", "ba" * 4}
    return {w: int(2 ** pick.uniform(0, 12)) for w in sorted(words) if len(w) >= shortest}


@pytest.mark.parametrize(("letters", "shortest", "frequent"), [("abé", 5, 1e-5), ("abcdefgß", 5, 0.02), ("ab日", 2, 1e-5)])
def test_same_as_a_plain_version(spark, monkeypatch, letters, shortest, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    counts = vocabulary(letters, 4, 300, shortest)
    rows = [(w, n, 1) for w, n in counts.items()] + [("a", 5, 1), (None, 9, 1)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, root int").repartition(3), min_chars=shortest)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == expected(counts, 2)


def test_near_words_share_a_listed_gram_and_differ_in_few(monkeypatch):
    words = sorted(vocabulary("abcd", 1, 400))
    plain = Grams(words, 5)
    names, counts = np.unique(np.concatenate([g[plain.left >= n] for n, g in plain.of_length.items()]), return_counts=True)
    affected, bits, listed = plain.postings(names[counts > 20], counts[counts > 20])
    checked = 0
    for i, a in enumerate(words):
        for j in range(i):
            if near(a, words[j]):
                checked += 1
                assert set(listed[i].tolist()) & set(listed[j].tolist())
                assert np.bitwise_count(bits[i] & ~bits[j]) <= affected[i] and np.bitwise_count(bits[j] & ~bits[i]) <= affected[j]
    assert checked > 300


def test_words_are_counted_as_a_regular_expression_finds_them(spark):
    texts = ["Ärger ärger ÄRGER Straße x×y÷z naïve", None, "", "don't-stop ÿÿÿÿÿ āāāāā ﬁve five\x00fives 日本words", "word " * 100_000, "w" * 50_000, "NAÏVE naïve\nnaÏve"]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 4)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert dict(map(tuple, count_words(docs, min_chars=4, min_count=1).collect())) == want
    assert dict(map(tuple, count_words(docs, min_chars=4, min_count=2).collect())) == {w: n for w, n in want.items() if n > 1}


def test_repeated_words_missing_counts_and_an_empty_table(spark):
    rows = spark.createDataFrame([("hello", 2), ("hello", 3), ("hallo", None), ("hallo", 2), ("world", None)], "word string, n long")
    assert sorted(map(tuple, spelling_variants(rows).collect()), key=str) == [("hallo", "hello", "hello", 2, 1, 5), ("hello", None, "hello", 5, 1, None), ("world", None, "world", 0, 0, None)]
    assert spelling_variants(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="min_chars"):
        spelling_variants(rows, min_chars=1)
