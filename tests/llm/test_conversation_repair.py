"""Conversation repair against all possible edits.  All chat turns here are made up for these tests."""

import random
import re
from itertools import product

import pytest

from clockwatch.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn int, role string, text string, turns string, cost int"


def every_repair(turns: str) -> tuple[int, str]:
    """The least cost and audit over all ways to edit, insert and name roles."""
    rows = [(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    found = []
    for kinds in product("KRD", repeat=len(rows)):
        if any(kind != "D" and fault in "bd" for kind, (_, fault) in zip(kinds, rows)):
            continue
        cost = sum({"K": 0, "R": 2, "D": 3}[kind] for kind in kinds)
        cost += sum(kind != "D" and fault == "t" for kind, (_, fault) in zip(kinds, rows))
        for added in product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + kind for n, kind in zip(added, [*kinds, ""]))
            # A changed or inserted turn may be a user's or an assistant's.
            initials = iter(initial for kind, (initial, _) in zip(kinds, rows) if kind == "K")
            pattern = "".join({"K": lambda: next(initials), "D": str}.get(edit, lambda: "?")() for edit in audit)
            if any(fits(pattern, whole) for whole in ("", *("s" * s + "ua" * n for s in (0, 1) for n in range(1, 9)))):
                found.append((cost + 2 * sum(added), audit))
    return min(found)


def fits(pattern: str, whole: str) -> bool:
    return len(pattern) == len(whole) and all(a == b or a == "?" and b in "ua" for a, b in zip(pattern, whole))


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_repair(seed):
    rng = random.Random(seed)
    turns = "".join(rng.choice("suaau x") + rng.choice("--tbd") for _ in range(seed % 5))
    assert repair.cheapest_repair(turns) == every_repair(turns)


def test_rows(spark):
    long = [(6, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", 0) for i in range(3001)]
    rows = [
        (1, 0, "user", "Where is it?", "", 0), (1, 1, "assistant", "By the door.", "", 0),
        (2, 5, "user", "Is it", "", 0), (2, 2, "user", " \n", "", 0), (2, 8, "user", "Is it", "", 0),
        (3, None, None, None, None, None), (4, 1, "assistant", "Hello.", "", 0), (4, 1, "assistant", "Hello.", "", 0),
        (None, 1, "system", "Be kind.", "", 0), *long,
    ]
    ids = spark.createDataFrame([(1,), (5,), (5,)], "conv_id bigint")
    got = {row.conv_id: row for row in repair.repair_conversations(
        spark.createDataFrame(rows, SCHEMA).repartition(4), ids
    ).collect()}
    counts = {
        key: (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit)
        for key, row in got.items()
    }
    assert counts.pop(6) == (0, 0, 0, 0, 0, 2, "K" * 3001 + "I")
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (4, 1, 1, 1, 2, 9, "DDD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 1, 0, 1, 5, "IKD"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 3, "D"),
    }
    assert got[2].repaired == []
    assert [tuple(turn) for turn in got[4].repaired] == [("user", ""), ("assistant", "Hello.")]
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repairs_are_sound():
    rng = random.Random(1)
    for _ in range(300):
        turns = [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice("ab.") * rng.randrange(3)) for _ in range(9)]
        pattern = "".join(role[0] + fault for (role, _), fault in zip(turns, repair.faults(turns)))
        after = repair.apply_edits(turns, repair.cheapest_repair(pattern)[1])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in after))
