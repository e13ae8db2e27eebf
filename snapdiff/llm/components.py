"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.sources.snapshots import scratch_root


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each of ``size`` items' group, given linked pairs."""
    root = np.arange(size)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch replaced by one from every node to the smallest it reaches there."""
    for batch in batches:
        nodes, places = np.unique(np.concatenate([batch.column(c).to_numpy() for c in (0, 1)]), return_inverse=True)
        root = joined(*places.reshape(2, -1), len(nodes))
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[root[linked]]), pa.array(nodes[linked])], ["a", "b"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``root``) for every node that occurs in a link.

    Nodes are integers. Those of one component share a root, which is one of them. The
    links of every batch are first reduced to stars, which shortens long chains. Each pass
    then merges every node into the first of its neighbours and itself, or where that one
    goes, and keeps only the links between merged nodes. First is the smallest node, which
    soon ends groups around a smallest member, and in every third pass the first in a
    random order, which shrinks the graph by a constant factor even when it is one long
    chain. A node with very many links is a partly aggregated minimum and a join against a
    table with one row per node, which adaptive execution can split. Links with a null end
    and links of a node to itself join nothing; an empty table gives an empty result.
    """
    scratch_root(links.sparkSession)
    edges = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    edges = edges.mapInArrow(stars, "a long, b long").distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chance = lambda c: F.xxhash64(F.col(c), F.lit(turn)) if turn % 3 == 2 else F.lit(0).cast("long")
        rank = lambda c: F.struct(chance(c).alias("rank"), F.col(c).alias("to"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        moves = first.select(F.col("a").alias("from"), F.least("best", rank("a"))["to"].alias("to")).checkpoint()
        onward = moves.toDF("via", "end")
        moves = moves.join(onward, moves["to"] == onward["via"]).select("from", F.col("end").alias("to")).checkpoint()
        roots = (
            roots.join(moves, roots["root"] == moves["from"], "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        left, right = moves.toDF("a", "a_to"), moves.toDF("b", "b_to")
        edges = (
            edges.join(left, "a").join(right, "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
            .checkpoint()
        )
        turn += 1
    return roots
