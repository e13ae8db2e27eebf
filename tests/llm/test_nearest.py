"""Nearest neighbours against comparing all vectors."""

import math

import numpy as np
import pytest

from snapdiff.llm import nearest
from snapdiff.llm.nearest import nearest_vectors


def plain(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = np.round(unit @ unit[list(ids).index(query)], 12)
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
    return [(int(ids[i]), float(score[i])) for i in order]


@pytest.mark.parametrize("tile", [8192, 30])
def test_most_true_neighbours_are_found_in_order(spark, monkeypatch, tile):
    monkeypatch.setattr(nearest, "TILE", tile)
    pick = np.random.default_rng(2)
    centres = pick.standard_normal((30, 16))
    vectors = (centres[pick.integers(30, size=3000)] + 0.6 * pick.standard_normal((3000, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies, so that ties decide
    ids = pick.permutation(3000)
    rows = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0"), leaf_rows=60).collect():
        found.setdefault(r.query_id, []).append(r)
    assert len(found) == 150
    hits = 0
    for query, answers in found.items():
        answers.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in answers] == [1, 2, 3, 4, 5]
        assert [(-round(r.score, 12), r.vec_id) for r in answers] == sorted((-round(r.score, 12), r.vec_id) for r in answers)
        true = dict(plain(ids, vectors.astype(float), query, 5))
        hits += sum(r.vec_id in true and math.isclose(true[r.vec_id], r.score, abs_tol=1e-9) for r in answers)
    assert hits / 750 > 0.9


def test_few_candidates_and_vectors_without_a_direction(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0, 1.0, 1.0]]
    rows = [(100 + i, v) for i, v in enumerate(odd)] + [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in nearest_vectors(table, table.where("vec_id = 1 or vec_id >= 100")).collect())
    assert found == [(1, 1, 2, pytest.approx(math.sqrt(0.5))), (1, 2, 3, -1.0)]
    assert nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("sample", [20_000, 250])
def test_each_length_is_searched_in_itself(spark, sample):
    pick, parts, start = np.random.default_rng(6), [], 0
    for length, n in ((8, 600), (3, 300), (12, 4)):
        parts.append((np.arange(start, start + n), pick.standard_normal((n, length))))
        start += n
    rows = spark.createDataFrame([(int(i), v.tolist()) for ids, vectors in parts for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0 or vec_id >= 900"), leaf_rows=60, sample=sample).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    for ids, vectors in parts:
        asked = [i for i in ids.tolist() if i % 20 == 0 or i >= 900]
        true = {i: {j for j, _ in plain(ids, vectors, i, 5)} for i in asked}
        assert all(len(found[i]) == len(true[i]) for i in asked)
        share = sum(len(found[i] & true[i]) for i in asked) / sum(map(len, true.values()))
        assert share == 1 if len(ids) < min(sample, 600) else share > 0.85
