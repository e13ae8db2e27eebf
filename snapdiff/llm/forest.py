"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again along random directions. A vector close to
a split goes to both sides, so near-duplicates are rarely parted, and hardly ever in all
trees. Only vectors that share a leaf are compared, exactly; pairs above the threshold
are links, and linked vectors form groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.components import connected_components, joined
from snapdiff.llm.groups import whole_groups
from snapdiff.llm.vectors import as_matrix, usable, usual_length
from snapdiff.sources.snapshots import scratch_root

#: Rows of a leaf that one comparison takes; larger leaves are compared tile by tile.
TILE = 2048

#: Matches that are checked against earlier leaves at a time.
MATCHES = 1 << 16


@dataclass(frozen=True)
class Forest:
    """Random directions by tree and level, and where each node splits (infinity: not at all)."""

    directions: np.ndarray
    splits: np.ndarray
    margin: float

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and leaf, numbered through all trees.

        Vectors may be shorter or longer than those that the trees were fitted on: the
        directions are cut or go on from their start, which keeps the scale of the splits.
        """
        rows, leaves = [], []
        for tree, directions in enumerate(self.directions.take(np.arange(unit.shape[1]) % self.directions.shape[2], axis=2)):
            row, node, along = np.arange(len(unit)), np.zeros(len(unit), dtype=np.int64), unit @ directions.T
            for level in range(self.depth):
                place, split = along[row, level], self.splits[tree, 2**level - 1 + node]
                left, right = place < split + self.margin, place >= split - self.margin
                row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
            rows.append(row)
            leaves.append(node + (tree << self.depth))
        return np.concatenate(rows), np.concatenate(leaves)


def grow_forest(unit: np.ndarray, rows: int, threshold: float, trees: int, leaf_rows: int, seed: int) -> Forest:
    """Choose directions at random and splits by a sample of the vectors.

    A node splits where the fewest vectors lie near the split, within the middle of its
    sample. A node that is one dense cluster, where most vectors would go to both sides,
    is left whole, so that copies don't multiply down the tree.
    """
    pick, size = np.random.default_rng(seed), unit.shape[1]
    depth = max(0, math.ceil(math.log2(max(rows, 1) / leaf_rows)))
    depth = min(depth, max(0, int(math.log2(max(len(unit), 1) / 8))))
    directions = pick.standard_normal((trees, depth, size))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    # Half the typical distance, along a direction, of two vectors that are just linked.
    margin = math.sqrt(2 - 2 * threshold) / math.sqrt(size) / 2
    splits = np.full((trees, 2**depth), np.inf)
    for tree in range(trees):
        groups, along = [np.arange(len(unit))], unit @ directions[tree].T
        for level in range(depth):
            below = []
            for node, members in enumerate(groups):
                place = np.sort(along[members, level])
                if len(place) >= 8:
                    tried = place[(np.linspace(0.2, 0.8, 13) * (len(place) - 1)).astype(int)]
                    near = np.searchsorted(place, tried + margin) - np.searchsorted(place, tried - margin)
                    if near.min() <= 0.4 * len(place):
                        splits[tree, 2**level - 1 + node] = tried[near.argmin()]
                split = splits[tree, 2**level - 1 + node]
                below += [members[along[members, level] < split + margin], members[along[members, level] >= split - margin]]
            groups = below
    return Forest(directions, splits, margin)


def compare(unit: np.ndarray, side: np.ndarray | None, weight: np.ndarray, leaves: np.ndarray, leaf: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and group of each vector within one leaf, or two tiles of it.

    A pair can share several leaves; its link counts only in the first of them.
    ``side`` tells two tiles apart that are only compared with each other.
    """
    found = [np.empty((2, 0), dtype=np.int64)]
    for start in range(0, len(unit), 512):
        a, b = np.nonzero(unit[start : start + 512] @ unit.T >= threshold - 1e-9)
        a += start
        keep = (a < b) if side is None else (a < b) & (side[a] != side[b])
        found.append(np.stack((a[keep], b[keep])))
    a, b = np.concatenate(found, axis=1)
    exact = (unit[a] * unit[b]).sum(axis=1) >= threshold
    a, b = a[exact], b[exact]
    links = np.zeros(len(unit), dtype=np.int64)
    for start in range(0, len(a), MATCHES):
        x, y = a[start : start + MATCHES], b[start : start + MATCHES]
        shared = (leaves[x][:, :, None] == leaves[y][:, None, :]).any(axis=2) & (leaves[x] >= 0) & (leaves[x] < leaf)
        new = ~shared.any(axis=1)
        np.add.at(links, x[new], weight[y[new]])
        np.add.at(links, y[new], weight[x[new]])
    return links, joined(a, b, len(unit))


def near_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93,
    trees: int = 6, leaf_rows: int = 2048, sample: int = 50_000, seed: int = 0,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and whether it is ``kept``.

    Vectors of one label are linked when their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable over links, and the vector that has it is kept. The trees are fitted on at
    most ``sample`` vectors; all are compared. Exact copies are compared once and counted in
    full. Vectors of different lengths have no cosine; each length is compared in itself.
    Null or zero vectors, those with null or non-finite components and those without a
    label are linked to nothing. Repeated rows count as vectors of their own, as do
    different vectors under one id.
    """
    scratch_root(rows.sparkSession)
    plain = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    marks = [F.xxhash64("vector", "label").alias("mark"), F.xxhash64(F.lit(1), "vector", "label").alias("mark2")]
    good = plain.where(usable("vector") & F.col("label").isNotNull())
    distinct = (
        good.groupBy(*marks).agg(F.min("id").alias("first_id"), F.count("*").alias("weight"), F.any_value("vector").alias("vector"), F.any_value("label").alias("label"))
        .withColumn("key", F.monotonically_increasing_id()).checkpoint()
    )
    usual = distinct.where(F.size("vector") == usual_length(distinct, "vector"))
    fitted = as_matrix(usual.orderBy("mark", "mark2").limit(sample).select("vector").toArrow()["vector"])
    forest = rows.sparkSession.sparkContext.broadcast(grow_forest(fitted, distinct.count(), threshold, trees, leaf_rows, seed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = np.zeros((2, 0), dtype=np.int64)
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                alike = np.flatnonzero(lengths == length)
                at, found = forest.value.leaves(as_matrix(batch["vector"].take(pa.array(alike))))
                row, leaf = np.concatenate((row, alike[at])), np.concatenate((leaf, found))
            order = np.lexsort((leaf, row))
            ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))], [*batch.schema.names, "leaves"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ("leaf", "group", "tile", "tile2")):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                part = table.slice(a, b - a)
                lists = part["leaves"].combine_chunks()
                size = lists.value_lengths().to_numpy()
                leaves = np.full((len(lists), size.max()), -1)
                leaves[np.arange(size.max()) < size[:, None]] = lists.flatten().to_numpy()
                key = part["key"].to_numpy()
                side = part["side"].to_numpy() if part["tile"][0] != part["tile2"][0] else None
                links, root = compare(as_matrix(part["vector"]), side, part["weight"].to_numpy(), leaves, part["leaf"][0].as_py(), threshold)
                told = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
                yield pa.RecordBatch.from_arrays([pa.array(key[told]), pa.array(links[told]), pa.array(key[root[told]])], ["key", "links", "root"])

    entries = distinct.select("key", F.xxhash64("label", F.size("vector")).alias("group"), "weight", "vector")
    placed = entries.mapInArrow(place, T.StructType([*entries.schema.fields, T.StructField("leaves", T.ArrayType(T.LongType()))])).checkpoint()
    in_leaf = placed.withColumn("leaf", F.explode("leaves"))
    tiles = in_leaf.groupBy("leaf", "group").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("key"), F.col("tiles"))
    dealt = (
        in_leaf.join(tiles, ["leaf", "group"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("leaf", "group", F.least("own", "other").alias("tile"), F.greatest("own", "other").alias("tile2"), (F.col("own") > F.col("other")).cast("int").alias("side"), "key", "weight", "vector", "leaves")
    )
    keys = ["leaf", "group", "tile", "tile2"]
    matches = dealt.repartition(*keys).sortWithinPartitions(*keys, "key").mapInArrow(match, "key long, links long, root long").checkpoint()

    links = matches.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(matches, "key", "root").withColumnRenamed("node", "key").withColumnRenamed("root", "group_key")
    grouped = distinct.join(links, "key", "left").join(roots, "key", "left").withColumn("group_key", F.coalesce("group_key", "key"))
    smallest = grouped.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    told = grouped.join(smallest, "group_key").select("mark", "mark2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    alone = ~(usable("vector") & F.col("label").isNotNull())
    marked = plain.select("id", *(F.when(alone, None).otherwise(m).alias(n) for m, n in zip(marks, ("mark", "mark2"), strict=True)))
    return marked.join(told, ["mark", "mark2"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True)))
