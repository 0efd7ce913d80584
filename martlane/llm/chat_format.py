"""Write conversations as training text, and tell which of it a model learns.

A template declares three things: how the turns of each role are marked, which
roles' texts count for the loss, and a finite-state machine that reads the
roles in order and says whether the turns follow each other as they should.

Texts may hold the template's own markers. Each such place gets one more
backslash behind its first character than it had, so no text ever holds a
marker, and taking one backslash away gives the text back exactly.

Everything here is a Spark expression; no Python runs on executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Marks:
    """What stands around the texts of a role, and whether they count for the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks by role, and the order of turns as state -> role -> next state.

    Turns of roles without marks of their own stand in ``other``, which also
    holds the role, ended by ``role_end``. Conversations begin in state
    ``start`` and may end in those of ``complete``.
    """

    marks: dict[str, Marks]
    order: dict[str, dict[str, str]]
    complete: tuple[str, ...]
    start: str = "start"
    other: Marks = Marks("[ROLE]", "[/ROLE]")
    role_end: str = "[TEXT]"

    def __post_init__(self) -> None:
        own = self.markers
        first = {m[0] for m in own}
        if len(set(own)) < len(own) or "\\" in "".join(own) or any(first & set(m[1:]) for m in own):
            raise ValueError("markers must differ, hold no backslash, and begin with a character that no marker has later on")
        if any(" " in state or not state for state in self.order):
            raise ValueError("states need names without spaces")

    @property
    def all_marks(self) -> list[Marks]:
        return [*self.marks.values(), self.other]

    @property
    def markers(self) -> list[str]:
        return [x for m in self.all_marks for x in (m.opening, m.closing)] + [self.role_end]


INSTRUCTION = Template(
    marks={
        "system": Marks("[SYS]", "[/SYS]"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", loss=True),
    },
    order={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    complete=("answered",),
)


def _any_of(strings: list[str]) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


def escape(text: Column, template: Template) -> Column:
    """``text`` without markers: where one stood, a backslash follows its first character."""
    places = [rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in template.markers]
    return F.regexp_replace(text, "|".join(places), r"$0\\")


def unescape(text: Column, template: Template) -> Column:
    """What :func:`escape` was given."""
    places = [rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in template.markers]
    return F.regexp_replace(text, "|".join(places), "")


def _by_role(role: Column, template: Template, value: Callable[[Marks], object], other: Column) -> Column:
    for name, marks in template.marks.items():
        other = F.when(role == name, F.lit(value(marks))).otherwise(other)
    return other


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCTION,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` (an array of ``text`` and
    ``loss``, whether the model learns this text), ``turns_in_order`` (how many
    turns the template's state machine accepts) and ``well_formed`` (it accepts
    all and the conversation may end there).

    Segments in order are the training text. Conversations out of order are
    formatted as well; filter on ``well_formed`` to leave them out. Turns are
    sorted by ``turn``, null first, equal ones by role and text; repeated rows
    are turns of their own. A null role or text counts as empty, rows without
    a conversation id form one conversation. Other columns are not read. A
    conversation is one row of the result, so it has to fit in one.
    """
    blank = lambda name: F.coalesce(F.col(f"`{name}`"), F.lit(""))
    steps = [(f"{state} {by}", to) for state, after in template.order.items() for by, to in after.items()]
    follows = F.create_map(*(F.lit(x) for step in steps for x in step))

    def read(machine: Column, by: Column) -> Column:
        # No step leads on from the empty state, which stands for turns out of order.
        state = F.coalesce(F.try_element_at(follows, F.concat(machine["state"], F.lit(" "), by)), F.lit(""))
        return F.struct(state.alias("state"), (machine["read"] + F.when(state == "", 0).otherwise(1)).alias("read"))

    def segments(t: Column) -> Column:
        other = F.concat(F.lit(template.other.opening), escape(t["role"], template), F.lit(template.role_end))
        parts = (
            (_by_role(t["role"], template, lambda m: m.opening, other), F.lit(False)),
            (escape(t["text"], template), _by_role(t["role"], template, lambda m: m.loss, F.lit(template.other.loss))),
            (_by_role(t["role"], template, lambda m: m.closing, F.lit(template.other.closing)), F.lit(False)),
        )
        return F.array(*(F.struct(x.alias("text"), loss.alias("loss")) for x, loss in parts))

    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("read"))
    whole = turns.select(
        F.col(f"`{conversation}`").alias("id"),
        F.struct(F.col(f"`{turn}`").alias("turn"), blank(role).alias("role"), blank(text).alias("text")).alias("turn"),
    )
    return (
        whole.groupBy("id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("machine", F.aggregate(F.transform("turns", lambda t: t["role"]), begin, read))
        .select(
            F.col("id").alias(conversation),
            F.flatten(F.transform("turns", segments)).alias("segments"),
            F.col("machine.read").alias("turns_in_order"),
            F.col("machine.state").isin(*template.complete).alias("well_formed"),
        )
    )


def formatted_text(segments: Column) -> Column:
    """The training text that segments make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = INSTRUCTION) -> Column:
    """The texts under the loss mask, one after the other, as they were written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: Template = INSTRUCTION) -> Column:
    """The turns of a training text: an array of ``role`` and ``text``."""
    own = _any_of([m.opening for m in template.marks.values()])
    named = rf"{re.escape(template.other.opening)}(.*?){re.escape(template.role_end)}"
    closing = _any_of([m.closing for m in template.all_marks])

    def turn(t: Column) -> Column:
        role = unescape(F.regexp_extract(t, f"(?s)^{named}", 1), template)
        for name, marks in template.marks.items():
            role = F.when(t.startswith(F.lit(marks.opening)), F.lit(name)).otherwise(role)
        text = F.regexp_replace(t, rf"(?s)^(?:{own}|{named})|{closing}\z", "")
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    turns = F.regexp_extract_all(formatted, F.lit(f"(?s)(?:{own}|{named}).*?{closing}"), F.lit(0))
    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the training text.

    One row per conversation: ``n_turns``; ``turns_sha256`` over each turn's
    role and text, every one ended by a line feed; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask; ``formatted_chars``; and
    the state machine's findings.
    """
    found = format_conversations(turns).withColumn("formatted", formatted_text(F.col("segments")))
    found = found.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("segments")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "turns_in_order",
        "well_formed",
    )
