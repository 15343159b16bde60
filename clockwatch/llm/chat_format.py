"""Chat formatting: conversations as marked text with a loss mask.

A ``ChatTemplate`` declares the marks around each role's text, which roles'
texts a model learns from, and the order that turns may take.  Formatting
gives, per conversation, a list of text segments, each with a flag that says
whether it counts in the loss; joined, they are the training text.

Marks that occur inside a text are escaped: each becomes the escape character
and a letter, and the escape character itself becomes itself and ``0``.  So a
formatted text contains a mark only where the template put it, and reading it
back gives the texts unchanged.

Everything is built-in Spark functions.  One conversation becomes one row, so
its turns must fit in a task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, the learned roles, and the state machine over roles.

    ``follows`` gives, for the start and for every role, the roles that may
    come next; a conversation may end after a role in ``ends``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    # Any other role: its name stands between the first two marks.
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "<</TURN>>")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)
    escape: str = "␛"

    def codes(self) -> dict[str, str]:
        """Each mark and what stands for it inside a text."""
        marks = [mark for pair in self.marks.values() for mark in pair] + list(self.other)
        return {mark: self.escape + chr(ord("a") + i) for i, mark in enumerate(marks)}


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` without any of the template's marks."""
    start = F.replace(text, F.lit(template.escape), F.lit(template.escape + "0"))
    return reduce(
        lambda done, item: F.replace(done, F.lit(item[0]), F.lit(item[1])), template.codes().items(), start
    )


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """The inverse of ``escaped``."""
    marked = reduce(
        lambda done, item: F.replace(done, F.lit(item[1]), F.lit(item[0])), template.codes().items(), text
    )
    return F.replace(marked, F.lit(template.escape + "0"), F.lit(template.escape))


def _by_role(role: Column, values: dict[str, str], otherwise: Column) -> Column:
    """A value chosen by role."""
    return reduce(lambda rest, item: F.when(role == item[0], item[1]).otherwise(rest), values.items(), otherwise)


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over an array of roles."""
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    last = F.aggregate(
        roles, F.lit(START),
        lambda state, role: F.when(F.array_contains(steps, F.concat(state, F.lit("\n"), role)), role),
    )
    return F.coalesce(last.isin(*template.ends), F.lit(False))


def format_conversations(
    turns: DataFrame, template: ChatTemplate, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``segments``, ``formatted`` and ``valid``.

    Turns are taken in ascending ``turn_col`` (null first), ties by role and
    text; repeated rows stay.  Null roles and texts count as empty ones.
    ``valid`` is false where the roles' order breaks the template's rules; such
    conversations are formatted all the same.  Other columns are not used.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    text = escaped(F.coalesce(F.col(text_col), F.lit("")), template)
    before, after, close = template.other
    named = F.concat(F.lit(before), escaped(role, template), F.lit(after))
    opening = _by_role(role, {r: pair[0] for r, pair in template.marks.items()}, named)
    closing = _by_role(role, {r: pair[1] for r, pair in template.marks.items()}, F.lit(close))
    rows = turns.select(
        F.col(id_col).alias(id_col),
        F.struct(
            F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
            opening.alias("opening"), closing.alias("closing"),
        ).alias("_turn"),
    )
    part = lambda value, learned: F.struct(value.alias("text"), learned.alias("learned"))
    no = F.lit(False)
    return (
        rows.groupBy(id_col)
        .agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
        .select(
            id_col,
            F.flatten(F.transform("_turns", lambda t: F.array(
                part(t.opening, no), part(t.text, t.role.isin(*template.learned)), part(t.closing, no)
            ))).alias("segments"),
            valid_order(F.transform("_turns", lambda t: t.role), template).alias("valid"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))
    )


def _quoted(marks: list[str]) -> str:
    return "|".join(f"\\Q{mark}\\E" for mark in marks)


def read_turns(formatted: Column, template: ChatTemplate) -> Column:
    """The ``(role, text)`` turns of a formatted text, as they were before formatting."""
    before, after, close = template.other
    openings = {pair[0]: role for role, pair in template.marks.items()}
    parts = F.filter(
        F.split(formatted, f"(?={_quoted([*openings, before])})"), lambda part: part != ""
    )

    def turn(part: Column) -> Column:
        named = part.startswith(before)
        role = F.substring_index(F.substring(part, len(before) + 1, 1 << 30), after, 1)
        body = F.substring_index(part, after, -1)
        for opening, known in openings.items():
            role = F.when(part.startswith(opening), known).otherwise(role)
            body = F.when(part.startswith(opening), F.substring(part, len(opening) + 1, 1 << 30)).otherwise(body)
        closings = [pair[1] for pair in template.marks.values()] + [close]
        for mark in closings:
            body = F.substring_index(body, mark, 1)
        return F.struct(
            F.when(named, unescaped(role, template)).otherwise(role).alias("role"),
            unescaped(body, template).alias("text"),
        )

    return F.transform(parts, turn)


def learned_text(segments: Column, template: ChatTemplate) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescaped(s.text, template)), ""
    )
