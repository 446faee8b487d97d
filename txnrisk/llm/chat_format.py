"""Chat formatting: conversations as training text with loss flags, readable back without loss.

A template says how a turn is written, which roles a model learns from and which turn may
follow which. Texts may spell out the template's control strings: a backslash after the first
character keeps them apart from real ones and comes off again when the text is read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"

# (state, role) to the next state; a pair that is not listed is out of order.
QUESTIONS_AND_ANSWERS = {
    (START, "system"): "instructed",
    (START, "user"): "asked",
    ("instructed", "user"): "asked",
    ("asked", "assistant"): "answered",
    ("answered", "user"): "asked",
}


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `start`, role, `message`, text, `end`.

    The text of roles in `learnt` is under the loss. `steps` is the machine that turns must
    follow, `final` the states in which a conversation is complete.
    """

    start: str = "[INST]"
    message: str = "[/INST]"
    end: str = "</s>"
    learnt: tuple[str, ...] = ("assistant",)
    steps: Mapping[tuple[str, str], str] = field(default_factory=lambda: dict(QUESTIONS_AND_ANSWERS))
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        marks = (self.start, self.message, self.end)
        first = {mark[:1] for mark in marks}
        if len(set(marks)) < 3 or any(len(m) < 2 or "\\" in m or first & set(m[1:]) for m in marks):
            raise ValueError("control strings must differ, have two characters or more, none of them a backslash, "
                             "and use their first characters nowhere else")

    def _spelt(self, taken: str) -> str:
        # The place after a control string's first character, whatever backslashes follow.
        marks = (self.start, self.message, self.end)
        return "|".join(rf"(?<={re.escape(m[0])}){taken}(?=\\*{re.escape(m[1:])})" for m in marks)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._spelt(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._spelt(r"\\"), "")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its segments and whether it is in order.

    Returns conv_id; segments, an array of (text, learnt) that joined are the training text;
    in_order, how many turns from the first on follow the template's machine; complete, whether all
    do and the last one ends a conversation.

    Turns are sorted by `turn`, rows without a number first; ties go by role, then text, and repeated
    rows are turns of their own. A null role or text counts as empty. Rows without a conv_id form
    one conversation. Conversations out of order are formatted all the same. Other columns are
    ignored. A conversation is one training example, so it must fit into a row.
    """
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segments(turn: Column) -> Column:
        def part(text, learnt):
            return F.struct(text.alias("text"), learnt.alias("learnt"))

        head = F.concat(F.lit(template.start), template.escape(turn["role"]), F.lit(template.message))
        return F.array(
            part(head, F.lit(False)),
            part(template.escape(turn["text"]), turn["role"].isin(*template.learnt)),
            part(F.lit(template.end), F.lit(False)),
        )

    steps = F.create_map(*(F.lit(x) for (state, role), to in template.steps.items() for x in (f"{state}\n{role}", to)))

    def step(seen: Column, turn: Column) -> Column:
        to = F.coalesce(F.try_element_at(steps, F.concat(seen["state"], F.lit("\n"), turn["role"])), F.lit(""))
        return F.struct(to.alias("state"), (seen["n"] + F.when(to != "", 1).otherwise(0)).alias("n"))

    walked = F.aggregate("turns", F.struct(F.lit(START).alias("state"), F.lit(0).alias("n")), step)
    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), walked.alias("end")).select(
        "conv_id", "segments", F.col("end.n").alias("in_order"), F.col("end.state").isin(*template.final).alias("complete")
    )


def training_text() -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join("segments.text", "")


def learnt_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """What the model learns from a formatted conversation: the texts under the loss, as they were said."""
    learnt = F.filter("segments", lambda segment: segment["learnt"])
    return F.array_join(F.transform(learnt, lambda segment: template.unescape(segment["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a training text as an array of (role, text), found by its control strings alone."""
    whole = F.split(text, re.escape(template.end))
    heads = f"{re.escape(template.start)}|{re.escape(template.message)}"

    def turn(written: Column) -> Column:
        parts = F.transform(F.split(written, heads), template.unescape)
        return F.struct(parts[1].alias("role"), parts[2].alias("text"))

    return F.transform(F.slice(whole, 1, F.size(whole) - 1), turn)
