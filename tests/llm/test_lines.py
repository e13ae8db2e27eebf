"""Repeated lines: the result of a plain version on odd rows, at any filter size."""

import random
import re
from collections import defaultdict

import pytest

from snapdiff.llm.lines import drop_repeated_lines

BLANK = " \t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))


def expected(docs, min_chars, min_docs):
    """Each row's text, line count and number of dropped lines."""
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in docs:
        old = (text or "").split("\n")
        new = [x for x in old if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])]
        out.append((doc_id, None if text is None else "\n".join(new), len(old), len(old) - len(new)))
    return out


@pytest.mark.parametrize("bits", [1 << 28, 100])
def test_same_as_a_plain_version(spark, bits):
    pick = random.Random(2)
    pool = [f"{'É' * (i % 12)}line {i}" for i in range(60)]
    shape = lambda line: pick.choice(["", " ", "\t\x0b"]) + pick.choice([line, line.upper().replace("É", "é"), line]) + pick.choice(["", "\r"])
    docs = [(i, "\n".join(shape(x) for x in pick.choices(pool, k=pick.randrange(12)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "\n\n"), (503, "line 1\n" * 20_000), (504, "x" * 300_000 + "\n" + pool[7])]
    frame = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id long, text string, n_lines int").repartition(7)
    found = drop_repeated_lines(frame, min_chars=10, min_docs=4, filter_bits=bits)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, 10, 4))
    assert found.where("n_dropped > 0").count() > 50


def test_a_line_of_documents_without_ids_stays_in_one_text(spark):
    docs = spark.createDataFrame([(None, f"{'a' * 50}\nown {i}", i) for i in range(6)], "doc_id long, text string, _gone int")
    rows = drop_repeated_lines(docs).collect()
    assert sorted(r.n_dropped for r in rows) == [0, 1, 1, 1, 1, 1]
    assert sorted(r.text.split("\n")[-1] for r in rows) == [f"own {i}" for i in range(6)]
    named = drop_repeated_lines(docs.unionByName(docs.selectExpr("7L doc_id", "text", "_gone").limit(1)))
    assert [r.doc_id for r in named.where("n_dropped = 0").collect()] == [7]


def test_empty_table_and_arguments(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(none).count() == 0
    with pytest.raises(ValueError, match="min_docs"):
        drop_repeated_lines(none, min_docs=1)
