"""Chat formatting: what is written reads back, whatever the texts hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
ROLES = ["user", "assistant", "system", "to]ol\n%", "", None]
# Made up for the test: texts that hold control strings, parts of them, and escaped ones.
TEXTS = ["</s>", r"[\INST]", "[/INST", "a [/INST", "<s", r"[\\/INST] [INST]", "", None, "\n", " ", "x </s>[TURN] user\nhi [/TURN]", r"<\s>", "[INST] ok [/INST]", "é" * 5000]


def read(formatted):
    turns, loss = chat.read_turns(F.col("formatted")), chat.read_loss(F.col("formatted"), F.col("loss_spans"))
    return {r.conv_id: r for r in formatted.select("*", turns.alias("turns"), loss.alias("loss")).collect()}


def test_all_texts_read_back(spark):
    rows = [(k, i, role, text, "x") for k, text in enumerate(TEXTS) for i, role in enumerate(ROLES)]
    found = read(chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA)))
    for k, text in enumerate(TEXTS):
        assert [tuple(t) for t in found[k].turns] == [(role or "", text or "") for role in ROLES]
        assert found[k].loss == (text or "")


def test_only_conflicting_texts_change(spark):
    rows = [(1, 0, "user", "a <b> [c]", ""), (1, 1, "assistant", "</s>", ""), (1, 2, "user", "d", ""), (1, 3, "assistant", "e", "")]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<s>[INST] a <b> [c] [/INST] <\\/s></s>[INST] d [/INST] e</s>"
    assert [row.formatted[s.start : s.end] for s in row.loss_spans] == ["<\\/s>", "e"]


def test_order_and_repeated_rows(spark):
    rows = [(1, None, "user", "last", ""), (1, 2, "user", "c", ""), (1, 1, "user", "b", ""), (1, 1, "user", "b", ""), (1, 1, "user", "a", "")]
    rows += [(None, 0, "user", "lost", "")]
    found = read(chat.format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert [t.text for t in found[1].turns] == ["a", "b", "b", "c", "last"]
    assert [t.text for t in found[None].turns] == ["lost"] and found[1].loss == ""


def test_no_conversations(spark):
    empty = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert chat.conversation_digests(empty).collect() == []
