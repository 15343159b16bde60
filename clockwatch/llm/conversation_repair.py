"""Repairing the structure of conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Blank and repeated turns have to go; any other
turn may be kept, given another role or deleted, and empty turns may be
inserted.  The repair with the lowest cost wins, and of equal ones that with
the least audit text (one letter per edit: D, I, K, R).

The repair grammar is in Chomsky normal form.  Its nonterminals are pairs of
places in the pattern of roles: ``(p, q)`` derives the turns that lead from
``p`` to ``q``, by the rules ``(p, q) -> (p, m) (m, q)``.  A cell holds, for a
span of turns, the least (cost, audit) of every nonterminal, closed under
insertion.  In such a grammar each way of halving a span gives the same
cell, so the table needs one split per span: spans double in length from
single turns to the whole conversation.  Only a turn's role initial and fault
matter, so conversations that agree in these share one parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, CHANGE_ROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED_COST = 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
LEGAL_PAIRS = {"su", "ua", "au"}

# Places in the pattern: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
# The role that a changed or inserted turn takes at each place.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

Cell = dict[tuple[int, int], tuple[int, str]]

RESULT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
    " audit string, repaired array<struct<role:string,text:string>>"
)


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    best: Cell = {}
    for ((p, m), (cost, audit)), ((n, q), (more, after)) in product(left.items(), right.items()):
        if m == n:
            found = cost + more, audit + after
            if (p, q) not in best or found < best[p, q]:
                best[p, q] = found
    return best


def _insertions() -> Cell:
    """What insertion alone derives: nothing, or turns from one place to another."""
    still: Cell = {(p, p): (0, "") for p in NEXT_ROLE}
    one: Cell = {(p, MOVES[p, role[0]]): (COSTS[INSERT], INSERT) for p, role in NEXT_ROLE.items()}
    closed = still
    while (longer := joined(closed, one) | closed) != closed:
        closed = longer
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn."""
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE) for p in NEXT_ROLE}
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED_COST if fault == TRUNCATED else 0
        for p, role in NEXT_ROLE.items():
            cell[p, MOVES[p, role[0]]] = COSTS[CHANGE_ROLE] + extra, CHANGE_ROLE
        for (p, kept), q in MOVES.items():
            if kept == initial:
                cell[p, q] = COSTS[KEEP] + extra, KEEP
    return joined(joined(INSERTIONS, cell), INSERTIONS)


@lru_cache(maxsize=20_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit for turns given as pairs of a role initial (or a blank) and a fault."""
    cells = [turn_cell(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    while len(cells) > 1:
        pairs = zip(cells[::2], cells[1::2])
        cells = [joined(left, right) for left, right in pairs] + cells[len(cells) - len(cells) % 2 :]
    whole = cells[0] if cells else INSERTIONS
    return min(whole[START, end] for end in (START, ASSISTANT) if (START, end) in whole)


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each (role, text)."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        if not text:
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(SOUND if text[-1] in SENTENCE_ENDS else TRUNCATED)
        seen.add(turn)
    return "".join(found)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns that an audit leaves."""
    rows, place, out = iter(turns), START, []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            role = role if edit == KEEP else NEXT_ROLE[place]
            place = MOVES[place, role[0]]
            out.append((role, text))
    return out


def repair_conversations(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the turns after it.

    Turns are taken in ascending ``turn_col`` (null first), ties by role and
    text.  ``gaps`` counts the numbers missing between the least and the
    greatest turn, ``illegal`` the neighbouring roles that may not follow each
    other; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault.
    Null roles and texts are empty ones.  Conversations that only occur in
    ``ids`` have no turns, and so no faults and no edits.  Other columns are not
    used.  One conversation becomes one row, so it must fit in a task's memory.
    """
    row = F.struct(
        F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(id_col).cast("bigint").alias("conv_id"), row.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    # ``collect_list`` leaves out the nulls that stand for a bare id.
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [repair(turns) for turns in batch["turns"].to_pylist()]
            columns = zip(*done) if done else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(values, kind) for values, kind in zip(columns, types))], names
            )

    names = [part.split()[0] for part in RESULT_SCHEMA.split(", ")]
    types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    return gathered.mapInArrow(repaired, RESULT_SCHEMA)


def repair(rows: list[dict]) -> tuple:
    """Counts, cost, audit and repaired turns of one conversation's ordered rows."""
    numbers = {row["turn"] for row in rows} - {None}
    turns = [(row["role"], row["text"]) for row in rows]
    found = faults(turns)
    initials = [role[:1] or " " for role, _ in turns]
    cost, audit = cheapest_repair("".join(initial + fault for initial, fault in zip(initials, found)))
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        found.count(BLANK), found.count(DUPLICATE), found.count(TRUNCATED),
        sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        cost, audit, [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    )
