"""Randomised checks of the comparison against a brute-force pairing in Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SCHEMA = "k bigint, a string, b bigint, c array<string>"

keys = st.one_of(st.none(), st.integers(0, 4))
texts = st.one_of(st.none(), st.sampled_from(["", "x", "y", "x|y", "N", "__NULL__"]))
nums = st.one_of(st.none(), st.integers(-2, 2))
arrays = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["p", "q"])), max_size=2))
rows = st.lists(st.tuples(keys, texts, nums, arrays), max_size=8)


def frozen(rows):
    return [(k, a, b, tuple(x) if x is not None else None) for (k, a, b, x) in rows]


def brute_force(prev, curr):
    prev, curr = frozen(prev), frozen(curr)
    out = Counter()
    for c in curr:
        partners = [p for p in prev if c[0] is not None and p[0] == c[0]]
        if not partners:
            out[c + ("I",)] += 1
        for p in partners:
            out[c + ("NC" if p[1:] == c[1:] else "U",)] += 1
    return out


def as_tuple(r):
    return (r.k, r.a, r.b, tuple(r.c) if r.c is not None else None, r.cdc_flag)


values = st.tuples(texts, texts, nums, arrays)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(values, values), min_size=1, max_size=6))
def test_framed_digest_equal_exactly_when_values_equal(spark, pairs):
    from snapdiff import with_fingerprint

    flat = [(i, side) + v for i, (a, b) in enumerate(pairs) for side, v in ((0, a), (1, b))]
    df = spark.createDataFrame(flat, "i int, side int, a string, b string, n bigint, c array<string>")
    got = {(r.i, r.side): r.row_hash for r in with_fingerprint(df, ["a", "b", "n", "c"]).collect()}
    for i, (a, b) in enumerate(pairs):
        same = frozen([a])[0] == frozen([b])[0]
        assert (got[(i, 0)] == got[(i, 1)]) == same
