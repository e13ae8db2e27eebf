"""SimHash near-duplicates against a plain, quadratic version."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from snapdiff.llm.components import connected_components
from snapdiff.llm.simhash import POSITION_GROUPS, drop_near_duplicates, fingerprint_links, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprints_and_groups_match_the_plain_version(spark):
    pick = random.Random(5)
    vocabulary = [f"Wort{i}É" for i in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice((1, 2, 3, 50, 400)))) for _ in range(60)]
    for _ in range(60):  # near copies: one word of a long text replaced
        words = pick.choice(texts).split(" ")
        words[pick.randrange(len(words))] = "new"
        texts.append("\t\n ".join(words))
    texts += [None, "", " \n", texts[3], texts[3].upper(), "a b c", "x " * 70_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    plain = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == plain
    near = [(a, b) for a, b in combinations(plain, 2) if (plain[a] ^ plain[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in found} == plain_components(plain, near)


def test_every_three_differing_positions_leave_a_group_untouched():
    assert len(POSITION_GROUPS) == 14
    for differing in combinations(range(8), 3):
        assert any(not set(differing) & set(group) for group in POSITION_GROUPS)


@pytest.mark.parametrize("long_list", [4096, 3])
def test_links_connect_what_all_pairs_would(spark, long_list):
    pick = random.Random(7)
    prints = {pick.getrandbits(64) for _ in range(30)}
    for base in list(prints):
        for _ in range(12):
            changed = base
            for _ in range(pick.randint(1, 5)):
                changed ^= 1 << pick.randrange(64)
            prints.add(changed)
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), long_list=long_list)
    found = {(r.a % 2**64, r.b % 2**64) for r in links.collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in found)
    near = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    assert plain_components(prints, found) == plain_components(prints, near)


def test_components_of_a_long_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(7, 7), (None, 3), (200, 200), (49, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    groups = {tuple(r.nodes) for r in found.groupBy("root").agg(F.sort_array(F.collect_set("node")).alias("nodes")).collect()}
    assert groups == {tuple(range(50)), tuple(range(100, 161))}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    long = " ".join(f"w{i}" for i in range(500))
    rows = [(9, long, "x"), (4, long, "y"), (4, long, "y"), (5, long + " more", "z"), (6, "other words here", None), (None, None, "n"), (None, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) in (
        sorted([(4, long, "y"), (6, "other words here", None), (None, t, "n")], key=str) for t in (None, "")
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5]), (None, texts[5])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows[:3], *rows[4:7]}, key=str)
