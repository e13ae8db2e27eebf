"""The Merkle manifest: roots, proofs and folded roots of a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from snapdiff.llm import manifest
from snapdiff.llm.manifest import Parent, merkle_manifest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def path(tree, i):
    """The siblings on the way up, and each parent's children with the node's place among them."""
    for nodes in tree[:-1]:
        first = i // 8 * 8
        yield nodes[first : first + 8], i - first
        i //= 8


def expected(rows):
    """rows: (id, group, leaf, current)."""
    rank = lambda x: (x is not None, x or "")
    groups = {}
    for row in sorted(rows, key=lambda r: (rank(r[1]), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = {name: levels([r[2] for r in members]) for name, members in groups.items()}
    top, out = levels([tree[-1][0] for tree in trees.values()]), []
    for g, (name, members) in enumerate(groups.items()):
        for i, (doc_id, _, leaf, current) in enumerate(members):
            steps = [*path(trees[name], i), *path(top, g)]
            proof = "".join("".join(run[:slot] + run[slot + 1 :]) for run, slot in steps)
            for run, slot in steps:
                current = digest(*run[:slot], current, *run[slot + 1 :])
            out.append((doc_id, name, leaf, trees[name][-1][0], top[-1][0], proof, current))
    return out


def test_same_as_a_plain_version(spark):
    sizes = {"en": 5000, "de": 64, "fr": 9, "": 1, "É": 8, None: 3} | {f"l{i}": 1 for i in range(7)}
    rows = [(10 * i if i else None, name, digest(f"{name}{i}"), digest(f"{name}{i}" + "x" * (i % 3 == 0))) for name, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, current string").repartition(5)
    found = merkle_manifest(leaves, current="current")
    key = lambda r: (r[2], r[0] or 0)
    got = sorted(map(tuple, found.collect()), key=key)
    assert got == sorted(expected(rows), key=key)
    assert all((r[6] == r[4]) == (r[2] == c) for r, c in zip(got, [r[3] for r in sorted(rows, key=key)], strict=True))


def test_repeated_rows_one_row_and_an_empty_table(spark):
    one = spark.createDataFrame([("a", None, digest("x"))], "doc_id string, lang string, leaf string")
    assert merkle_manifest(one).collect() == [("a", None, digest("x"), digest("x"), digest("x"), "", digest("x"))]
    twice = merkle_manifest(one.unionByName(one)).collect()
    assert twice == [("a", None, digest("x"), *[digest(digest("x"), digest("x"))] * 2, digest("x"), digest(digest("x"), digest("x")))] * 2
    assert merkle_manifest(one.limit(0)).count() == 0


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", "b", 1), ("", "éb", 1), (None, "éb", 1), ("-", "éb", None)], "a string, b string, n int")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [digest("2:é1:b1:1"), digest("0:3:éb1:1"), digest("-3:éb1:1"), digest("1:-3:éb-")]


@pytest.mark.parametrize("slot", range(3))
def test_a_parent_resumes_before_the_replaced_child(slot):
    children = ["a" * 64, "b" * 64, "c" * 64]
    parent, changed = Parent(children), [*children]
    changed[slot] = "d" * 64
    assert parent.digest == digest(*children) and parent.fold(slot, "d" * 64) == digest(*changed)
    assert parent.siblings(slot) == "".join(children[:slot] + children[slot + 1 :])
    assert manifest.BLOCK == 8**4
