"""The prefix trie against a plain dictionary.  All chat turns here are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clockwatch.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn int, role string, text string, turns string, depth int"


def sha(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def every_node(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(set), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows = []
    for node, found in members.items():
        below = [other for other in members if other[: len(node)] == node]
        rows.append((
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
            sum(not children[other] for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
            sha(i for i in found if len(conversations[i]) == len(node)),
        ))
    return sorted(rows, key=str)


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["Hello there.", "", "a  b\tc", "Fine, thanks."]
    found = {i: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randrange(6))] for i in range(60)}
    # A third are copies of one conversation, and one is long.
    return found | {i: [("u", "Hello there."), ("a", "Fine, thanks.")] for i in range(60, 90)} | {
        90: [("u", "Hello there.")] * 300
    }


@pytest.mark.parametrize("branch_turns", [1, 25, 10_000])
def test_all_nodes(spark, branch_turns):
    conversations = made_up(branch_turns)
    rows = [(i, t, *turn, "", 0) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = trie.prefix_trie(
        spark.createDataFrame(rows, SCHEMA).repartition(5), ids, branch_turns=branch_turns
    ).collect()
    assert sorted(map(tuple, got), key=str) == every_node(conversations)


def test_odd_rows(spark):
    rows = [
        (None, 1, "u", "No id.", "", 0), (4, None, None, None, "", 0), (4, 2, "u", "x", "", 0), (4, 2, "u", "x", "", 0),
        (5, 1, "", "", "", 0), (5, 7, "u", "x", "", 0), (6, 1, "u1", "x", "", 0), (7, 1, "u", "1x", "", 0),
    ]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == every_node({
        -1: [("u", "No id.")], 4: [("", ""), ("u", "x"), ("u", "x")], 5: [("", ""), ("u", "x")], 6: [("u1", "x")],
        7: [("u", "1x")],
    })
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(3)
    digests = rng.integers(0, 1 << 63, (5000, 2), np.uint64)
    table = trie.SlotTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
    assert table.slots(digests[:0]).tolist() == []
