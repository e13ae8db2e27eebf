"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a sample; every vector is then filed under the leaf that its path of
nearest centres leads to. A query walks the tree best bin first: a priority queue always
opens the node with the nearest centre, so leaves come up in order of promise. How many
leaves to visit is calibrated: a few queries are answered exactly, and the visits are
widened until the leaves hold the wanted share of those true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.groups import whole_groups
from snapdiff.llm.vectors import as_matrix, usable
from snapdiff.sources.snapshots import scratch_root

#: Children of a node.
BRANCHES = 8

#: Rows of a leaf that are searched at a time; larger leaves are dealt out by tiles.
TILE = 8192


@dataclass
class Node:
    """A node of the tree; a leaf has a number and no children."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


@dataclass
class Tree:
    root: Node
    leaves: int

    def file(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out, waiting = np.zeros(len(unit), dtype=np.int64), [(self.root, np.arange(len(unit)))]
        while waiting:
            node, rows = waiting.pop()
            if node.leaf >= 0:
                out[rows] = node.leaf
            elif len(rows):
                nearest = (unit[rows] @ node.centres.T).argmax(axis=1)
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, found, order = [(0.0, 0, self.root)], [], 1
        while queue and len(found) < most:
            node = heapq.heappop(queue)[2]
            if node.leaf >= 0:
                found.append(node.leaf)
                continue
            for closeness, child in zip((node.centres @ query).tolist(), node.children, strict=True):
                heapq.heappush(queue, (-closeness, order, child))
                order += 1
        return found


def grow_tree(unit: np.ndarray, leaves: int, seed: int) -> Tree:
    """Split the largest node by spherical k-means until there are about ``leaves`` leaves."""
    pick, root, count = np.random.default_rng(seed), Node(), 1
    waiting = [(-len(unit), 0, root, np.arange(len(unit)))]
    done: list[Node] = []
    while waiting:
        _, _, node, rows = heapq.heappop(waiting)
        if len(waiting) + len(done) + 1 >= leaves or len(rows) < 2 * BRANCHES:
            done.append(node)
            continue
        centres = unit[pick.choice(rows, BRANCHES, replace=False)]
        for _ in range(8):
            nearest = (unit[rows] @ centres.T).argmax(axis=1)
            sums = np.stack([unit[rows[nearest == i]].sum(axis=0) for i in range(BRANCHES)])
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
        nearest = (unit[rows] @ centres.T).argmax(axis=1)
        if np.bincount(nearest).max() == len(rows):  # copies can't be split
            done.append(node)
            continue
        node.centres = centres
        for i in range(BRANCHES):
            node.children.append(child := Node())
            heapq.heappush(waiting, (-(nearest == i).sum(), count := count + 1, child, rows[nearest == i]))
    for number, node in enumerate(done):
        node.leaf = number
    return Tree(root, len(done))


def best_of(queries: np.ndarray, query_ids: np.ndarray, unit: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest rows of other ids: places of the query and row, and cosines."""
    found = []
    for i, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        near = np.round(unit @ query, 12)  # equal vectors tie, whatever the order of additions
        others = np.flatnonzero(ids != own)
        if len(others) > k:
            others = others[near[others] >= np.partition(near[others], -k)[-k]]
        chosen = others[np.lexsort((ids[others], -near[others]))[:k]]
        found.append(np.stack((np.full(len(chosen), i), chosen)))
    q, row = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    return q, row, (queries[q] * unit[row]).sum(axis=1)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


FOUND = "query_id long, vec_id long, score double"


def exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The true neighbours of a few ``queries`` (``id``, ``vector``): all rows are compared, in blocks."""
    shared = rows.sparkSession.sparkContext.broadcast((queries["id"].to_numpy(), as_matrix(queries["vector"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit = shared.value
        for batch in batches:
            own = batch["id"].to_numpy()
            q, row, score = best_of(unit, ids, as_matrix(batch["vector"]), own, k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(own[row]), pa.array(score)], ["query_id", "vec_id", "score"])

    return ranked(rows.select("id", "vector").mapInArrow(search, FOUND), k)


def search_leaves(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ``rows`` that each query finds in every leaf it visits.

    Both have ``id``, ``vector`` and ``leaf``. Large leaves are dealt out by tiles.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ("leaf", "tile")):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                part = table.slice(a, b - a)
                ids, unit = part["id"].to_numpy(), as_matrix(part["vector"])
                split = int(part["is_query"].to_numpy(zero_copy_only=False).argmax()) if part["is_query"][-1].as_py() else len(ids)
                if 0 < split < len(ids):
                    q, row, score = best_of(unit[split:], ids[split:], unit[:split], ids[:split], k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[split:][q]), pa.array(ids[row]), pa.array(score)], ["query_id", "vec_id", "score"])

    tiles = rows.groupBy("leaf").agg(F.ceil(F.count("*") / TILE).alias("tiles")).where("tiles > 1")
    number = F.coalesce("tiles", F.lit(1).cast("long"))
    dealt = rows.join(F.broadcast(tiles), "leaf", "left").select("leaf", F.pmod(F.xxhash64("id"), number).alias("tile"), F.lit(False).alias("is_query"), "id", "vector")
    visited = queries.join(F.broadcast(tiles), "leaf", "left").select(
        "leaf", F.explode(F.sequence(F.lit(0).cast("long"), number - 1)).alias("tile"), F.lit(True).alias("is_query"), "id", "vector"
    )
    both = dealt.unionByName(visited).repartition("leaf", "tile").sortWithinPartitions("leaf", "tile", "is_query")
    return both.mapInArrow(search, FOUND)


def search_by_tree(filed: DataFrame, asked: DataFrame, k: int, recall: float, sample: int, leaf_rows: int, calibration: int, seed: int) -> DataFrame:
    """What the queries ``asked`` find among ``filed`` vectors, all of one length, in the leaves they visit."""
    chance = F.xxhash64("id", F.lit(seed))
    fitted = as_matrix(filed.orderBy(chance, "id").limit(sample).select("vector").toArrow()["vector"])
    tree = grow_tree(fitted, math.ceil(filed.count() / leaf_rows), seed)
    shared = filed.sparkSession.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.file(as_matrix(batch["vector"])))], ["id", "vector", "leaf"])

    schema = T.StructType([*filed.schema.fields, T.StructField("leaf", T.LongType())])
    leaves = filed.mapInArrow(file, schema).checkpoint()
    tests = asked.orderBy(chance, "id").limit(calibration).toArrow()
    true = exact_neighbours(leaves, tests, k).join(leaves.select(F.col("id").alias("vec_id"), "leaf").distinct(), "vec_id").select("query_id", "leaf").toArrow()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visits(v, tree.leaves), 1)} for i, v in zip(tests["id"].to_pylist(), as_matrix(tests["vector"]), strict=True)}
    needed = sorted(order[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist(), strict=True))
    most = needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] if needed else tree.leaves

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [shared.value.visits(v, most) for v in as_matrix(part["vector"])]
                row = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
                yield pa.RecordBatch.from_arrays([part["id"].take(row), part["vector"].take(row), pa.array(np.concatenate(found).astype(np.int64))], ["id", "vector", "leaf"])

    return search_leaves(leaves, asked.mapInArrow(visit, schema), k)


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5,
    recall: float = 0.95, sample: int = 20_000, leaf_rows: int = 256, calibration: int = 100, seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``: query_id, rank, vec_id, score.

    Nearness is the cosine, in double precision; ties go to the smaller id. A query does
    not find rows with its own id. A tree is fitted on at most ``sample`` vectors, and
    ``calibration`` queries decide how many leaves hold ``recall`` of the true neighbours;
    every row is filed and can be found. Vectors of different lengths have no cosine, so
    each length is searched in itself: the most frequent one and any with over ``sample``
    vectors by a tree of its own, the others exactly. Null or zero vectors, those with
    null or non-finite components and those without an id take no part. Repeated rows
    count once. With fewer than ``k`` candidates all are returned.
    """
    scratch_root(rows.sparkSession)
    plain = lambda t: t.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where(usable("vector") & F.col("id").isNotNull()).distinct()
    filed, asked, length = plain(rows), plain(queries).groupBy("id").agg(F.min("vector").alias("vector")), F.size("vector")
    sizes = filed.groupBy(length.alias("length")).agg(F.count("*").alias("n"))
    told = sizes.agg(F.max_by("length", F.struct("n", "length")).alias("usual"), F.collect_list(F.when(F.col("n") > sample, F.col("length"))).alias("large"), F.count("*").alias("all")).first()
    own_tree = sorted({told["usual"] or 0, *told["large"]})
    found = [search_by_tree(filed.where(length == n), asked.where(length == n), k, recall, sample, leaf_rows, calibration, seed) for n in own_tree]
    if told["all"] > len(own_tree):
        rest = lambda t: t.where(~length.isin(own_tree)).withColumn("leaf", length.cast("long"))
        found.append(search_leaves(rest(filed), rest(asked), k))
    return ranked(reduce(DataFrame.unionByName, found), k).select("query_id", "rank", "vec_id", "score")
