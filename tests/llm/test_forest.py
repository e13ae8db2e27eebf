"""Near-duplicate vectors against comparing all pairs."""

import math

import numpy as np
import pytest

from snapdiff.llm import forest
from snapdiff.llm.forest import near_vectors


def plain(ids, vectors, labels, threshold):
    """Links and smallest reachable id of every vector, from all pairs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= threshold) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low[None, :], low.max()).min(axis=1))
        if (new == low).all():
            return linked.sum(axis=1), low
        low = new


def made(seed, clusters, rest, size=16):
    pick = np.random.default_rng(seed)
    parts = [pick.standard_normal((rest, size))]
    for n, noise in clusters:
        parts.append(pick.standard_normal(size) + noise * pick.standard_normal((n, size)))
    vectors = np.concatenate(parts).astype(np.float32)
    ids = pick.permutation(len(vectors)) * 3
    return ids, vectors, pick.integers(0, 2, len(vectors))


@pytest.mark.parametrize("tile", [2048, 40])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(forest, "TILE", tile)
    ids, vectors, labels = made(3, [(300, 0.02), (40, 0.15), (5, 0.1), (2, 0.01)], 1500)
    vectors[7], labels[7] = vectors[8], labels[8]  # an exact copy
    rows = spark.createDataFrame([(int(i), v.tolist(), int(x), "n") for i, v, x in zip(ids, vectors, labels, strict=True)], "vec_id long, embedding array<float>, label int, key string")
    found = {r.vec_id: r for r in near_vectors(rows, leaf_rows=150).collect()}
    links, low = plain(ids, vectors.astype(float), labels, 0.93)
    got = np.array([found[i].n_links for i in ids])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    same = np.array([found[i].component_id for i in ids]) == low
    assert same.mean() > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_vectors_without_a_direction_or_label_link_to_nothing(spark):
    good, inf, nan = [1.0, 2.0], math.inf, math.nan
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(50, good, 1), (51, good, 1), (51, good, 1), (52, [1e-30, 2e-30], 1), (53, good, None), (54, good, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(tuple(r) for r in near_vectors(table).collect())
    alone = [(i, 0, i, True) for i in range(len(odd))]
    assert found == [*alone, (50, 3, 50, True), (51, 3, 50, False), (51, 3, 50, False), (52, 3, 50, False), (53, 0, 53, True), (54, 0, 54, True)]
    assert near_vectors(table.limit(0)).count() == 0


def test_each_length_is_compared_in_itself(spark):
    pick, rows, expected = np.random.default_rng(4), [], {}
    for length, n in ((16, 900), (5, 300), (40, 300)):
        centres = pick.standard_normal((n // 3, length))
        vectors = np.repeat(centres, 3, axis=0) + 0.01 * pick.standard_normal((n, length))
        ids = np.arange(len(rows), len(rows) + n)
        rows += [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)]
        expected |= dict(zip(ids.tolist(), zip(*(x.tolist() for x in plain(ids, vectors, np.ones(n), 0.93)), strict=True), strict=True))
    rows += [(5000, [1.0, 0.0], 1), (5001, [1.0, 0.0, 0.0], 1), (5002, [2.0, 0.0, 0.0], 1)]
    expected |= {5000: (0, 5000), 5001: (1, 5001), 5002: (1, 5001)}
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), leaf_rows=100).collect()
    assert len(found) == len(rows)
    assert np.mean([expected[r.vec_id] == (r.n_links, r.component_id) for r in found]) > 0.99
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id >= 5000} == {i: expected[i] for i in (5000, 5001, 5002)}


def test_a_dense_cluster_does_not_multiply_down_the_tree():
    _, vectors, _ = made(1, [(3000, 0.001)], 1000)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    grown = forest.grow_forest(unit, 4000, 0.93, trees=3, leaf_rows=60, seed=0)
    assert len(grown.leaves(unit)[0]) < 3 * 4000 * 4
