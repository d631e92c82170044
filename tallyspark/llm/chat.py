"""Chat formatting: conversations as one training text each, with a loss mask.

A template names, for every role, the control strings around its turns and whether the model
learns from the text. A finite-state machine over the roles checks the order of turns. Control
strings that occur inside texts are escaped, so the formatted text can be read back exactly.
Everything is built-in Spark SQL; turns travel through one shuffle, by conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """``roles``: the markers by role. ``other``: opening, name end and closing of any other role's
    turn, whose opening carries the role's name. ``moves``: the roles that may follow each state;
    the states are ``start`` and the roles. ``final``: the roles that a conversation may end with.
    Markers have two characters or more and no backslash."""

    roles: dict[str, Turn]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    moves: dict[str, tuple[str, ...]] = field(default_factory=dict)
    final: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        return sorted({x for t in self.roles.values() for x in (t.opening, t.closing)} | set(self.other))


INSTRUCT = Template(
    roles={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    moves={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def escape(text: Column, template: Template) -> Column:
    """A backslash before each backslash and before the second character of each control string."""
    inside = [rf"(?<={re.escape(c[0])}){re.escape(c[1])}" + (f"(?={re.escape(c[2:])})" if c[2:] else "") for c in template.controls()]
    return F.regexp_replace(text, "|".join([r"\\", *inside]), r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def in_order(roles: Column, template: Template) -> Column:
    """Whether the machine accepts the array of roles."""
    moves = {f"{state}>{role}": role for state, following in template.moves.items() for role in following}
    table = F.create_map(*[F.lit(x) for pair in moves.items() for x in pair])
    state = F.aggregate(roles, F.lit("start"), lambda s, r: F.coalesce(F.try_element_at(table, F.concat(s, F.lit(">"), r)), F.lit("rejected")))
    return state.isin(*template.final)


def format_chats(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of text and loss flag, in order), ``in_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go
    by ``turn`` (null first), ties by role, then text; repeated rows stay. A null role or text counts
    as empty. Conversations in a wrong order are formatted like the others and flagged. Rows without
    ``conv_id`` form one conversation.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    start, middle, end = template.other
    opening, closing, loss = F.concat(F.lit(start), escape(role, template), F.lit(middle)), F.lit(end), F.lit(False)
    for name, t in template.roles.items():
        opening, closing, loss = (F.when(role == name, F.lit(x)).otherwise(y) for x, y in ((t.opening, opening), (t.closing, closing), (t.loss, loss)))
    row = F.struct("turn", role.alias("role"), escape(text, template).alias("body"), opening.alias("opening"), closing.alias("closing"), loss.alias("loss"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(segment(t.opening, F.lit(False)), segment(t.body, t.loss), segment(t.closing, F.lit(False)))))
    return chats.select("conv_id", segments.alias("segments"), in_order(F.col("turns.role"), template).alias("in_order"))


def read_chats(formatted: Column, template: Template = INSTRUCT) -> Column:
    """The turns (array of role and text) in a formatted text."""
    start, middle, end = template.other
    openings = "|".join(re.escape(t.opening) for t in template.roles.values())
    closings = "|".join(re.escape(t.closing) for t in template.roles.values())
    pattern = rf"(?s)(?:({openings})|{re.escape(start)}(.*?){re.escape(middle)})(.*?)(?:{closings}|{re.escape(end)})"
    found = [F.regexp_extract_all(formatted, F.lit(pattern), F.lit(i)) for i in (1, 2, 3)]
    names = F.create_map(*[F.lit(x) for name, t in template.roles.items() for x in (t.opening, name)])
    role = lambda t: F.coalesce(F.try_element_at(names, t["0"]), unescape(t["1"]))
    return F.transform(F.arrays_zip(*[f.alias(str(i)) for i, f in enumerate(found)]), lambda t: F.struct(role(t).alias("role"), unescape(t["2"]).alias("text")))


def chat_digests(chats: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Digests of formatted chats, read back from their segments: the turns and the learned text."""
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    read = chats.select("conv_id", "in_order", text.alias("formatted"), learned.alias("learned")).withColumn("turns", read_chats(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
