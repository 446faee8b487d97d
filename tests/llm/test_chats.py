"""Chat formatting against a plain-Python version and as a round trip."""

import random

import pytest
from pyspark.sql import functions as F

from txnrisk.llm.chat_format import ChatTemplate, format_conversations, learnt_text, read_turns, training_text

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "<|message|>", "<|end|>", learnt=("assistant", "tool"))]


def made_up_turns():
    """Invented turns: odd rows, and texts made of control strings, their pieces and backslashes."""
    draw = random.Random(5)
    bits = ["[INST]", "[/INST]", "</s>", "<|start|>", "<|end|>", "<", "[", "\\", "/s>", "INST]", "é😀", " ", "\n", "$1"]
    rows = [
        (1, 0, "user", None, "x"), (1, 1, None, "no role", None), (2, None, "user", "unnumbered", None),
        (2, 0, "assistant", "", None), (3, 0, "user", "tie b", None), (3, 0, "user", "tie a", None),
        (3, 0, "user", "tie a", None), (None, 0, "user", "no conversation", None), (4, 0, "assistant", "long " * 20_000, None),
        (5, 0, "[INST]", "role spelt as a control string", None),
    ]
    for conv in range(10, 60):
        rows += [(conv, turn, ("user", "assistant")[turn % 2], "".join(draw.choices(bits, k=draw.randint(0, 12))), None)
                 for turn in range(draw.randint(1, 6))]
    return rows


def in_order(roles, template):
    state, n = "start", 0
    for role in roles:
        state = template.steps.get((state, role))
        if state is None:
            return n, False
        n += 1
    return n, state in template.final


@pytest.mark.parametrize("template", TEMPLATES)
def test_turns_and_learnt_text_come_back_from_the_training_text(spark, template):
    rows = made_up_turns()
    random.Random(1).shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), template)
    found = {
        r["conv_id"]: r for r in formatted.select(
            "conv_id", "in_order", "complete", training_text().alias("text"), learnt_text(template).alias("learnt"),
            read_turns(training_text(), template).alias("turns")).collect()
    }
    assert found.keys() == {r[0] for r in rows}
    for conv, row in found.items():
        number = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=number)]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["learnt"] == "".join(text for role, text in turns if role in template.learnt)
        assert (row["in_order"], row["complete"]) == in_order([role for role, _ in turns], template)
        assert row["text"].count(template.end) == len(turns)


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_without_python_workers(spark):
    plan = format_conversations(spark.createDataFrame(made_up_turns(), SCHEMA).where("turn >= 0"))
    text = plan.select(read_turns(training_text()))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text


@pytest.mark.parametrize("marks", [("a", "bc", "de"), ("<a>", "<b<", "<c>"), ("<a>", "<a>", "<c>"), ("<\\>", "[b]", "[c]")])
def test_ambiguous_control_strings_are_refused(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_a_plain_conversation_reads_naturally(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Hello", "")], SCHEMA)  # made up
    row = format_conversations(turns).select(training_text(), F.col("complete")).first()
    assert tuple(row) == ("[INST]user[/INST]Hi</s>[INST]assistant[/INST]Hello</s>", True)
