"""Packing tokenized documents into sequences of a fixed length.

Packing is hierarchical. Each task packs its own pieces by best fit, longest first.
After that, at most one of its sequences is half empty or more, so all that another
task could still use is that one and a few of the emptiest others. These go up a tree
as items of their own and are packed by best fit again, until one node is left; every
other sequence is final where it was made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.tokens import token_blocks
from snapdiff.sources.snapshots import scratch_root

#: Children of a node of the merge tree.
FAN_IN = 8

#: Pieces that a task packs at a time, and their bytes, which bounds its memory.
GROUP_PIECES, GROUP_BYTES = 1 << 15, 16 << 20


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, fresh = 0, count()  # bit n of spaces: some bin has n places free
    for i, length in zip((order := np.argsort(-lengths, kind="stable")).tolist(), lengths[order].tolist(), strict=True):
        if fitting := spaces >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = with_free[free].pop()
            if not with_free[free]:
                spaces ^= 1 << free
        else:
            free, chosen = capacity, next(fresh)
        bins[i], offsets[i] = chosen, capacity - free
        with_free[free - length].append(chosen)
        spaces |= 1 << (free - length)
    return bins, offsets


def as_bytes(ids: np.ndarray) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()


def pack_documents(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024, end: int = 2,
    content: Callable[[np.ndarray], object] = as_bytes, content_field: T.StructField = T.StructField("ids", T.BinaryType()),
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a byte-pair vocabulary without its suffix; ``end``
    closes every document, so an empty or null text is one token. Only a document longer
    than a sequence is cut: into full pieces, of which the first may be shorter. Returns
    a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``sequence_id``, ``offset`` (its place there, without gaps from 0) and
    what ``content`` makes of its ids, by default the ids themselves. Repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    scratch_root(docs.sparkSession)
    id_field = docs.schema[doc_id]
    schema = T.StructType([
        id_field, T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        content_field, T.StructField("bin", T.LongType()), T.StructField("place", T.LongType()), T.StructField("up", T.LongType()),
    ])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.fieldNames()
        fresh, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for row, ids, bounds in token_blocks(batch.column(1), vocabulary, end):
                held.append(_pieces(batch.column(0).slice(row, len(bounds) - 1), ids, bounds, capacity, content))
                if sum(x.num_rows for x in held) >= GROUP_PIECES or sum(x.nbytes for x in held) >= GROUP_BYTES:
                    yield from (packed := _packed(held, capacity, fresh)).rename_columns(names).to_batches()
                    fresh, held = fresh + packed.num_rows, []
        if held:
            yield from _packed(held, capacity, fresh).rename_columns(names).to_batches()

    pieces = docs.select(doc_id, text).mapInArrow(compute, schema).checkpoint()
    moved = _merged(pieces.where("up is not null").groupBy("bin").agg(F.max("up").alias("fill")), capacity)
    return pieces.join(moved, "bin", "left").select(
        doc_id, "piece", "start", "length", content_field.name,
        F.coalesce("to", "bin").alias("sequence_id"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _pieces(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int, content: Callable) -> pa.Table:
    """The pieces of a block of tokenized documents."""
    total = np.diff(bounds)
    pieces = -(-total // capacity)
    doc = np.repeat(np.arange(len(total)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    stop = total[doc] - (pieces[doc] - 1 - piece) * capacity
    start = np.maximum(stop - capacity, 0)
    made = [content(ids[a:b]) for a, b in zip((bounds[doc] + start).tolist(), (bounds[doc] + stop).tolist(), strict=True)]
    return pa.table([doc_ids.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(stop - start), pa.array(made)], ["id", "piece", "start", "length", "content"])


def _packed(held: list[pa.Table], capacity: int, fresh: int) -> pa.Table:
    """Pieces with their bin and place; ``up`` is the fill of the bins that go up the tree."""
    table = pa.concat_tables(held)
    lengths = table.column("length").to_numpy()
    bins, places = best_fit(lengths, capacity)
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    goes = np.zeros(len(fill), dtype=bool)
    goes[_emptiest(fill, capacity)] = True
    return (
        table.append_column("bin", pa.array(bins + fresh)).append_column("place", pa.array(places))
        .append_column("up", pa.array(fill[bins], mask=~goes[bins]))
    )


def _emptiest(fill: np.ndarray, capacity: int) -> np.ndarray:
    """The bins another node can use: one half empty bin from each of its other children needs one."""
    lowest = np.argsort(fill, kind="stable")[: FAN_IN + 1]
    return lowest[fill[lowest] < capacity]


def _merged(bins: DataFrame, capacity: int) -> DataFrame:
    """Where bins moved to: ``bin``, ``to`` and ``shift``, from best fit up the tree."""
    members = bins.select("bin", F.col("bin").alias("to"), F.lit(0).cast("long").alias("shift"), "fill", F.shiftright("bin", 32).alias("node"), F.lit(True).alias("up"))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        roots = group[group["up"]].drop_duplicates("to").sort_values("to")
        chosen, places = best_fit(roots["fill"].to_numpy(), capacity)
        first = roots["to"].to_numpy()[np.unique(chosen, return_index=True)[1]] if len(roots) else roots["to"].to_numpy()
        fill = np.bincount(chosen, weights=roots["fill"]).astype(np.int64) if len(roots) else np.zeros(0, np.int64)
        goes = np.isin(np.arange(len(fill)), _emptiest(fill, capacity))
        at = pd.Series(np.arange(len(roots)), index=roots["to"]).reindex(group["to"].where(group["up"])).to_numpy()
        live = ~np.isnan(at)
        item = at[live].astype(int)
        group.loc[live, "shift"] += places[item]
        group.loc[live, "to"], group.loc[live, "fill"], group.loc[live, "up"] = first[chosen[item]], fill[chosen[item]], goes[chosen[item]]
        return group.assign(node=group["node"] // FAN_IN)

    last = members.agg(F.max("node")).first()[0] or 0
    while True:
        members = members.groupBy("node").applyInPandas(merge, members.schema).checkpoint()
        if not last:
            return members.where("bin <> to or shift <> 0").select("bin", "to", "shift")
        last //= FAN_IN
