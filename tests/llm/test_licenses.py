"""Licence scan against a plain word-by-word search, and the expression parser."""

import random
import re

import pytest

from snapdiff.llm.licenses import BASE_PHRASES, evaluate, expression_parts, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [
        (i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None, sorted({x for _, x in hits})


def test_places_match_a_plain_search(spark):
    pick = random.Random(2)
    parts = ["GNU General Public License", "apache\n license,", "CC-BY", "cc by cc", "MIT", "license", "été", "x9", "--", "mit\tLICENSE", "licenses", "\x00"]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "...", "cc by", "acc by", "cc bye", "mit license " * 50_000, "É" * 1000 + " cc by"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = scan_licenses(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert all(set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1 for r in rows)
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "labels", "openness"), [
    ("mit", {"mit"}, 0.9),
    ("mit or gpl-2.0-only and agpl-3.0", {"mit", "gpl", "agpl"}, 0.9),
    ("(mit or gpl-2.0-only) and agpl-3.0", {"mit", "gpl", "agpl"}, 0.3),
    ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, 0.7),
    ("cc-by-nc-4.0 or some-licence", {"cc-by-nc", "some-licence"}, 0.5),
])
def test_expressions(text, labels, openness):
    found, value = evaluate(expression_parts(text))
    assert found == labels and value == pytest.approx(openness)


def test_an_expression_ends_where_it_stops_making_sense():
    assert expression_parts("mit and */ more") == ["mit"]
    assert expression_parts("(mit or") == [] and expression_parts("or mit") == [] and expression_parts("") == []
    assert expression_parts("mit) x") == ["mit"] and expression_parts("mit this is text") == ["mit"]
    assert expression_parts("((mit)) or isc (") == ["(", "(", "mit", ")", ")", "or", "isc"]


def test_tags_and_further_notices(spark):
    texts = ["# SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nimport x", "// SPDX-License-Identifier:\nMIT", "All rights reserved.", "Licensed under CC BY-NC 4.0."]
    rows = scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [["gpl", "mit"], [], ["all-rights-reserved"], ["cc-by", "cc-by-nc"]]
    assert [r.score for r in rows] == [0.9, 0.0, 0.0, 0.2]


@pytest.mark.parametrize(("text", "labels"), [
    ("A license expression can be long", []), ("the SPDX license identifier is useful", []), ("license expression", []),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["apache", "mit"]), ('"license_expression": "isc"', ["isc"]), ("license-expression = 'MIT'", ["mit"]),
])
def test_only_a_marked_tag_has_an_expression(spark, text, labels):
    assert scan_licenses(spark.createDataFrame([(text,)], "text string")).first().labels == labels
