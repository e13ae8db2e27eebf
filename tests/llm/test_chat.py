"""Role repair against trying every repair; all conversations are made up for the test."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from snapdiff.llm import chat
from snapdiff.llm.chat import ASSISTANT, FOLLOWS, INSERT, MERGE, NAME, RELABEL, START, SYSTEM, TO_SYSTEM, USER, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, action string"


def least_cost(roles):
    """The price of the cheapest repair among all of them."""
    best = float("inf")
    for plan in product(product((SYSTEM, USER, ASSISTANT), ("new", "merge", SYSTEM, USER, ASSISTANT)), repeat=len(roles)):
        state, cost = START, 0
        for role, (target, way) in zip(roles, plan, strict=True):
            cost += 0 if role == target else (RELABEL if role else NAME) + TO_SYSTEM * (target == SYSTEM)
            if way == "merge":
                cost += MERGE if state == target else float("inf")
                continue
            if way != "new":
                cost += INSERT if way in FOLLOWS[state] else float("inf")
                state = way
            cost += 0 if target in FOLLOWS[state] else float("inf")
            state = target
        best = min(best, cost)
    return best


def spent(rows):
    """The price of a repair that was made."""
    total = 0
    for r in rows:
        source = chat.NAMES.get((r.role or "").strip().lower(), 0)
        total += 0 if chat.ROLES[source] == r.repaired_role else (RELABEL if source else NAME) + TO_SYSTEM * (r.repaired_role == "system")
        total += MERGE * (r.action == "merge") + INSERT * (r.inserted_role is not None)
    return total


def conversations(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: r.place):
        out.setdefault(r.conv_id, []).append(r)
    return out


@pytest.mark.parametrize("stretch", [4096, 2])
def test_repairs_are_legal_and_as_cheap_as_any(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "STRETCH", stretch)
    pick = random.Random(4)
    names = ["system", "user", "assistant", None, "Human ", "narrator"]
    source = {c: pick.choices(names, k=pick.randint(1, 4)) for c in range(60)}
    rows = [(c, i, r, f"t{i}", "x") for c, roles in source.items() for i, r in enumerate(roles)]
    pick.shuffle(rows)
    found = conversations(format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert found.keys() == source.keys()
    for c, repaired in found.items():
        assert [r.role for r in repaired] == source[c]
        assert spent(repaired) == least_cost([chat.NAMES.get((r or "").strip().lower(), 0) for r in source[c]])
        text = "".join(r.fragment for r in repaired)
        turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
        assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns) == text
        assert re.fullmatch("s?(ua)*u?", "".join(r[0] for r, _ in turns))
        assert re.findall(r"t\d", text) == [f"t{i}" for i in range(len(source[c]))]


def test_a_long_conversation_is_repaired_in_stretches(spark):
    long = spark.range(20_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 7 == 3, "user").otherwise(F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")).alias("role"),
        F.lit("x").alias("text"),
    )
    rows = conversations(format_conversations(long))[1]
    assert [r.turn for r in rows] == list(range(20_000))
    text = "".join(r.fragment for r in rows)
    assert re.fullmatch(r"(<\|im_start\|>user\n[x\n]*<\|im_end\|>\n<\|im_start\|>assistant\n[x\n]*<\|im_end\|>\n)+(<\|im_start\|>user\n[x\n]*<\|im_end\|>\n)?", text)


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "system", None), (None, 1, "assistant", "b"), (None, 1, "assistant", "b"), (None, None, None, None), (2, -3, "user", "y" * 1_000_000)]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversations(format_conversations(docs))
    tag = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert "".join(r.fragment for r in found[1]) == tag("system", "") + tag("user", "a\na")
    assert sorted(r.fragment for r in found[None]) == sorted([tag("user", "")] + [tag("user", "b")] * 2)
    assert len(found[2][0].fragment) == len(tag("user", "")) + 1_000_000
    assert format_conversations(docs.limit(0)).count() == 0


def test_conversations_with_text_ids(spark):
    # Made-up turns.
    rows = [("a1", 0, "user", "hi"), ("a1", 1, "assistant", "hello"), ("b", 0, "user", "ho"), (None, 0, "user", "alone")]
    named = format_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    ids = {"a1": 1, "b": 2, None: None}
    numbered = format_conversations(spark.createDataFrame([(ids[r[0]], *r[1:]) for r in rows], "conv_id long, turn long, role string, text string")).collect()
    assert sorted(str((ids[r[0]], *r[1:])) for r in named) == sorted(str(tuple(r)) for r in numbered)
