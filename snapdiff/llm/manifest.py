"""A Merkle tree over a table's rows: one root for the table, and a short proof for each row.

The rows of each group form a tree of their own, and the groups' roots form the tree above
them. Parents keep a copy of the hash state before each of their children, so a row that
may have changed is folded to the root from those states: each parent resumes the state
before the row's place with the new digest and the siblings to its right.

Trees are built in blocks of a few levels. A task holds one block at a time, however many
rows the table or a group has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.names import qcol
from snapdiff.sources.snapshots import scratch_root

#: Children of a parent, and levels of a block.
FAN_OUT, LEVELS = 8, 4
BLOCK = FAN_OUT**LEVELS

#: The parents above a node, from the lowest up: the node's place among the children, and these.
PATH = "array<struct<slot: int, children: array<string>>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for each null, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """The digests of neighbouring nodes, with the state of their parent's hash before each of them."""

    def __init__(self, children: list[str]) -> None:
        self.children, self.before, state = children, [], sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.right = ["".join(children[i + 1 :]) for i in range(len(children))]

    def fold(self, slot: int, child: str) -> str:
        """The parent's digest with another child in that place."""
        state = self.before[slot].copy()
        state.update((child + self.right[slot]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot]) + self.right[slot]


def climb(digests: list[str], total: int) -> tuple[list[list[Parent]], str]:
    """The parents of a block by level, and the node at its top; ``total`` nodes are in the whole tree."""
    levels: list[list[Parent]] = []
    while total > 1 and len(levels) < LEVELS:
        levels.append([Parent(digests[i : i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)])
        digests, total = [p.digest for p in levels[-1]], -(-total // FAN_OUT)
    return levels, digests[0]


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with each row's ``place`` in its ``tree`` by ``order``, from 0, and the tree's ``total``.

    Rows are dealt out by range, so that a large tree spreads over many tasks.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    dealt = dealt.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return dealt.join(runs, ["tree", "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "total")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _raised(nodes: DataFrame) -> DataFrame:
    """The top of each block as a node (``tree``, ``place``, ``total``, ``digest``)."""

    def raise_block(rows: pa.Table) -> pa.Table:
        rows, total = rows.sort_by("place"), rows["total"][0].as_py()
        top = climb(rows["digest"].to_pylist(), total)[1]
        made = {"tree": rows["tree"][0].as_py(), "place": rows["block"][0].as_py(), "total": -(-total // BLOCK), "digest": top}
        return pa.Table.from_pylist([made])

    return _blocks(nodes).select("tree", "block", "place", "total", "digest").groupBy("tree", "block").applyInArrow(
        raise_block, "tree string, place long, total long, digest string"
    )


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Nodes by tier, each made of the blocks of the one below, up to one node per tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tiers.append(_raised(tiers[-1]).checkpoint())
    return tiers


def _lowered(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """``path`` of each node of the lowest of ``tiers``, given those one tier above the highest.

    ``subroot`` and ``root`` go along.
    """

    def lower(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels, _ = climb(rows["digest"].to_pylist(), rows["total"][0].as_py())
        one, out = above.to_pylist()[0], []
        for i, place in enumerate(rows["place"].to_pylist()):
            steps = [(level[i // FAN_OUT ** (k + 1)], i // FAN_OUT**k % FAN_OUT) for k, level in enumerate(levels)]
            out.append(one | {"place": place, "path": [{"slot": slot, "children": parent.children} for parent, slot in steps] + one["path"]})
        return pa.Table.from_pylist(out, above.schema)

    for nodes in reversed(tiers):
        paths = _blocks(nodes).groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(lower, paths.schema).checkpoint()
    return paths


def merkle_manifest(leaves: DataFrame, doc_id: str = "doc_id", group: str = "lang", leaf: str = "leaf", current: str | None = None) -> DataFrame:
    """The proof of every row of ``leaves``, and the root it leads to.

    ``leaf`` is the row's digest when the tree is built (:func:`row_digest`) and ``current``
    names the digest it has now, by default the same. Returns ``doc_id``, ``group``,
    ``leaf``, ``subroot`` (the group's root), ``root``, ``proof`` (the digests of the
    siblings on the way up, from the lowest, left to right) and ``folded_root``, which
    equals ``root`` exactly if the row is unchanged.

    In a group, leaves ascend by id, then digest; a null id comes first, and so does the
    group without a name. Every eight nodes have a parent, as do the fewer at the end, until
    one node is left: a group of one row is its own root. Repeated rows are leaves of their
    own. An empty table has no rows here.
    """
    scratch_root(leaves.sparkSession)
    # Text that is never null and keeps the groups' order.
    tree = F.coalesce(F.concat(F.lit("="), qcol(group).cast("string")), F.lit(""))
    rows = leaves.select(
        tree.alias("tree"), qcol(doc_id).alias("id"), qcol(group).alias("group"), qcol(leaf).alias("digest"), qcol(current or leaf).alias("current")
    ).withColumn("copy", F.monotonically_increasing_id()).checkpoint()
    rows = numbered(rows, "id", "digest", "copy").checkpoint()
    tiers = _tiers(rows.select("tree", "place", "total", "digest"))
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = numbered(groups, "name").checkpoint()
    upper = _tiers(groups.select("tree", "place", "total", "digest"))

    # From the root down to the groups, and from there to the blocks of rows.
    top = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    named = _lowered(upper[:-1], top).join(groups.select("place", "name", F.col("digest").alias("own")), "place")
    tops = named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("own").alias("subroot"), "root", "path")
    paths = _lowered(tiers[1:-1], tops)

    id_type, group_type = (leaves.schema[c].dataType.simpleString() for c in (doc_id, group))

    def prove(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, one = rows.sort_by("place"), above.to_pylist()[0]
        levels, _ = climb(rows["digest"].to_pylist(), rows["total"][0].as_py())
        higher = [(Parent(step["children"]), step["slot"]) for step in one["path"]]
        proofs = ["".join(parent.siblings(slot) for parent, slot in higher)]
        for level in reversed(levels):
            proofs = [parent.siblings(slot) + rest for parent, rest in zip(level, proofs, strict=True) for slot in range(len(parent.children))]
        folded = rows["current"].to_pylist()
        for i, digest in enumerate(folded):
            place = i
            for level in levels:
                digest = level[place // FAN_OUT].fold(place % FAN_OUT, digest)
                place //= FAN_OUT
            for parent, slot in higher:
                digest = parent.fold(slot, digest)
            folded[i] = digest
        same = lambda text: pa.array([text] * len(rows), pa.string())
        return pa.table([
            rows["id"], rows["group"], rows["digest"], same(one["subroot"]), same(one["root"]), pa.array(proofs, pa.string()), pa.array(folded, pa.string()),
        ], ["id", "group", "leaf", "subroot", "root", "proof", "folded_root"])

    schema = f"id {id_type}, group {group_type}, leaf string, subroot string, root string, proof string, folded_root string"
    proved = _blocks(rows).groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(prove, schema)
    return proved.select(F.col("id").alias(doc_id), F.col("group").alias(group), "leaf", "subroot", "root", "proof", "folded_root")
