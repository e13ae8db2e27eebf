"""Repairing the roles of conversations at the least cost, and rendering them.

A legal conversation is a path through an automaton: an optional system turn, then user
and assistant in turn. Each source turn may keep its role, take another, be merged into
the turn before it, or have an empty turn put in front of it, all at a price. Dynamic
programming finds the cheapest path.

The costs of a stretch of turns, for every state it may begin and end in, are a small
matrix, and the matrices of neighbouring stretches combine. A long conversation is
therefore cut into stretches that are summed up separately, joined by their matrices
alone, and repaired separately once the states between them are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.groups import whole_groups

#: States of the automaton: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")

#: Turns that may follow each state.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

#: Other names of the roles.
NAMES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

#: Prices. Naming a turn without a known role is cheaper than contradicting one.
MERGE, NAME, RELABEL, INSERT = 2, 1, 3, 4

#: Added where a turn is made a system turn, so that it rather becomes a user's.
TO_SYSTEM = 1

#: Turn numbers in a stretch.
STRETCH = 4096

STATES = "conv long, stretch long, entry int, leaving int, last boolean"


class Move(NamedTuple):
    """The cheapest way to take a source turn from one state to another."""

    cost: float
    action: str
    inserted: int


@cache
def moves() -> dict[tuple[int, int, int], Move]:
    """Moves by (source role or 0, state before, state after)."""
    out = {}
    for role in range(4):
        for before in range(4):
            for after in (SYSTEM, USER, ASSISTANT):
                price = 0 if role == after else (RELABEL if role else NAME) + TO_SYSTEM * (after == SYSTEM)
                ways = [Move(price, "relabel" if price else "keep", 0)] if after in FOLLOWS[before] else []
                ways += [Move(price + INSERT, "relabel" if price else "keep", x) for x in FOLLOWS[before] if after in FOLLOWS[x]]
                ways += [Move(price + MERGE, "merge", 0)] if after == before else []
                if ways:
                    out[role, before, after] = min(ways)
    return out


@cache
def steps() -> np.ndarray:
    """The costs of :func:`moves` as a matrix for each source role."""
    out = np.full((4, 4, 4), np.inf)
    for key, move in moves().items():
        out[key] = move.cost
    return out


def through(roles: list[int]) -> np.ndarray:
    """Least cost of a run of turns from each state to each other."""
    total = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for role in roles:
        total = (total[:, :, None] + steps()[role]).min(axis=1)
    return total


def cheapest_path(matrices: list[np.ndarray], entry: int, leaving: int | None = None) -> list[int]:
    """States before, between and after the matrices on the cheapest path; ties go to the lower state."""
    cost, back = np.where(np.arange(4) == entry, 0, np.inf), []
    for matrix in matrices:
        options = cost[:, None] + matrix
        back.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    path = [int(cost.argmin()) if leaving is None else leaving]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def role_number(role: str) -> Column:
    """A source role as a number; 0 for one that is missing or unknown."""
    known = F.create_map(*(F.lit(x) for pair in NAMES.items() for x in pair))
    return F.coalesce(F.try_element_at(known, F.coalesce(F.lower(F.trim(role)), F.lit(""))), F.lit(0))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost matrix of every stretch."""
    for rows, bounds in whole_groups(batches, ("conv", "stretch")):
        roles, first = rows["number"].to_pylist(), pa.array(bounds[:-1])
        costs = [through(roles[a:b]).ravel().tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield from pa.table([rows["conv"].take(first), rows["stretch"].take(first), pa.array(costs)], ["conv", "stretch", "costs"]).to_batches()


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which the cheapest path enters and leaves every stretch."""
    for rows, bounds in whole_groups(batches, ("conv",)):
        costs = rows["costs"].combine_chunks().flatten().to_numpy().reshape(-1, 4, 4)
        paths = [cheapest_path(list(costs[a:b]), START) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        last = np.zeros(rows.num_rows, dtype=bool)
        last[bounds[1:] - 1] = True
        states = [pa.array([s for p in paths for s in part(p)], pa.int32()) for part in (lambda p: p[:-1], lambda p: p[1:])]
        yield from pa.table([rows["conv"], rows["stretch"], *states, pa.array(last)], ["conv", "stretch", "entry", "leaving", "last"]).to_batches()


def render(path: list[int], roles: list[int], texts: list[str], last: bool, opening: str, closing: str) -> Iterator[tuple[str, str, str | None, str]]:
    """Action, repaired role, inserted role and fragment of each turn on a path."""
    for i, (before, after) in enumerate(zip(path[:-1], path[1:], strict=True)):
        move = moves()[roles[i], before, after]
        if move.action == "merge":
            out = "\n" + texts[i]
        else:
            out = closing if before != START else ""
            if move.inserted:
                out += opening.format(role=ROLES[move.inserted]) + closing
            out += opening.format(role=ROLES[after]) + texts[i]
        yield move.action, ROLES[after], ROLES[move.inserted], out + (closing if last and i == len(texts) - 1 else "")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    opening: str = "<|im_start|>{role}\n", closing: str = "<|im_end|>\n",
) -> DataFrame:
    """One row per source turn: its repair, and its fragment of the rendered conversation.

    Returns the conversation, ``turn`` and ``role`` as given, ``place`` (sorts the turns of
    a conversation), ``action`` (keep, relabel or merge), ``repaired_role``,
    ``inserted_role`` (an empty turn put before this one, or null) and ``fragment``. The
    fragments of a conversation, joined by place, are its text; being separate, they never
    make one row of a conversation of any length.

    Turns are ordered by number, those without one first, and by role and text where
    numbers are equal; a repeated row is a turn of its own, so it is merged with its twin.
    A turn without a conversation stands alone. A null text counts as empty.
    """
    key = F.xxhash64(role, text, turn)
    # Conversations are told apart by a number, which ids of other types get from a hash.
    whole = isinstance(turns.schema[conv_id].dataType, T.IntegralType)
    number = F.col(conv_id).cast("long") if whole else F.when(F.col(conv_id).isNotNull(), F.xxhash64(conv_id))
    plain = turns.select(
        F.coalesce(number, key).alias("conv"),
        F.when(F.col(conv_id).isNull(), F.lit(-(2**62))).otherwise(F.coalesce(F.floor(F.col(turn) / STRETCH), F.lit(-(2**61)))).cast("long").alias("stretch"),
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"), role_number(role).alias("number"),
        F.xxhash64(text).alias("text_key"),
    )
    order = ["turn", "number", "text_key"]
    in_order = lambda rows, *first: rows.repartition("conv", "stretch").sortWithinPartitions("conv", "stretch", *first, *order)
    narrow = plain.where("conv_id is not null").select("conv", "stretch", "number", "turn", "text_key")
    costs = in_order(narrow).mapInArrow(_sum_up, "conv long, stretch long, costs array<double>")
    states = costs.repartition("conv").sortWithinPartitions("conv", "stretch").mapInArrow(_connect, STATES)

    kept = [T.StructField("conv_id", turns.schema[conv_id].dataType), T.StructField("turn", turns.schema[turn].dataType), T.StructField("role", T.StringType())]
    made = [T.StructField(n, T.StringType()) for n in ("action", "repaired_role", "inserted_role", "fragment")]
    schema = T.StructType([*kept, T.StructField("place", T.LongType()), *made])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ("conv", "stretch")):
            numbers, texts, out, taken, places = rows["number"].to_pylist(), rows["text"].to_pylist(), [], [], []
            entry, leaving, last, stretch = (rows[c].to_pylist() for c in ("entry", "leaving", "last", "stretch"))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if entry[a] is None:  # turns without a conversation
                    parts = [(i, i + 1, START, None, True) for i in range(a, b)]
                else:  # the first row holds the states of the stretch
                    parts = [(a + 1, b, entry[a], leaving[a], last[a])]
                for first, stop, before, after, ends in parts:
                    path = cheapest_path([steps()[n] for n in numbers[first:stop]], before, after)
                    out += render(path, numbers[first:stop], texts[first:stop], ends, opening, closing)
                    taken += range(first, stop)
                    places += [max(stretch[a], -1) * 2**32 + i for i in range(stop - first)]
            own = rows.select(["conv_id", "turn", "role"]).take(pa.array(taken, pa.int64()))
            yield from pa.table([*own.columns, pa.array(places, pa.int64()), *(pa.array(c, pa.string()) for c in zip(*out, strict=True))], schema.fieldNames()).to_batches()

    headed = plain.unionByName(states.withColumn("number", F.lit(0)), allowMissingColumns=True)
    return in_order(headed, F.col("entry").isNull()).mapInArrow(repair, schema)
