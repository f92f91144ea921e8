"""The trie of conversation openings against a plain-Python version."""

import hashlib
import random

import pytest

from macrospark.llm import conversation_trie
from macrospark.llm.queries import branched

TURNS = "conv_id long, turn long, role string, text string, depth string"


def openings(convs):
    """All openings of ``{conv_id: turns}``, as ``shared_openings`` returns them."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    below, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        convs_here, children = members[node], below.get(node, [])
        saved = (len(convs_here) - 1) * len(node[-1][1].encode()) if node else 0
        leaves, saved = sum(c[0] for c in children) or 1, saved + sum(c[1] for c in children)
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        rows.append((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here),
                     len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            below.setdefault(node[:-1], []).append((leaves, saved))
    return sorted(rows, key=str)


def turns_of(convs):
    return [(c, i, role, text, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("size", [1, 7, 200_000])
def test_openings_do_not_depend_on_the_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(conversation_trie, "RANGE_TURNS", size)
    rng = random.Random(size)
    convs = {c: tuple((rng.choice("ua"), rng.choice(["", "x", "yé"])) for _ in range(rng.choice([1, 1, 2, 3, 6])))
             for c in range(40)} | {c: (("u", "same"),) for c in range(100, 125)}
    df = conversation_trie.conversations(spark.createDataFrame(turns_of(convs), TURNS))
    assert rows_of(conversation_trie.shared_openings(df)) == openings(convs)


def test_a_long_conversation_and_one_without_turns(spark):
    long = tuple(("u", str(i % 7)) for i in range(3_000))
    convs = {1: long, 2: long[:2_999], 3: ()}
    df = conversation_trie.conversations(spark.createDataFrame(turns_of(convs), TURNS))
    df = df.unionByName(spark.createDataFrame([(3, [])], df.schema))
    assert rows_of(conversation_trie.shared_openings(df)) == openings(convs)


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 5, "u", "b", None), (1, None, "u", "a", None), (1, 5, "u", "b", None), (2, 0, "u", "a", None),
            (2, 1, "u", "b", None), (2, 2, "u", "b", None), (3, 0, None, None, None), (None, 0, "u", "a", None)]
    df = spark.createDataFrame(rows, TURNS)
    convs = {1: (("u", "a"), ("u", "b"), ("u", "b")), 3: (("", ""),)}
    convs[2] = convs[1]
    assert rows_of(conversation_trie.shared_openings(conversation_trie.conversations(df))) == openings(convs)
    assert conversation_trie.shared_openings(conversation_trie.conversations(df.limit(0))).count() == 0


def test_branches_open_like_the_first_of_five(spark):
    convs = spark.createDataFrame([(c, [f"{c}-{i}" for i in range(n)]) for c, n in [(5, 9), (6, 1), (7, 10), (11, 9)]],
                                  "conv_id long, turns array<string>")
    # crc32 of "5", "6", "7" and "11", modulo 9.
    taken = {5: 2226203566 % 9, 6: 498629140 % 9, 7: 1790921346 % 9, 11: 3596227959 % 9}
    got = {r.conv_id: r.turns for r in branched(convs).collect()}
    own = {c: [f"{c}-{i}" for i in range(n)] for c, n in [(5, 9), (6, 1), (7, 10), (11, 9)]}
    assert got == {c: (own[5][:taken[c]] if c < 10 else []) + own[c][taken[c]:] for c in own}
