r"""Chat formatting that can be read back without loss.

A conversation becomes one training text: a user's turn reads
``[INST] text [/INST]``, the assistant's `` text</s>``, a system prompt
``[SYSTEM_PROMPT] text [/SYSTEM_PROMPT]``, and any other role's turn
``[TURN] role``, a line break and ``text [/TURN]``. The whole starts with ``<s>``.

A text may hold such control strings itself and so end its turn early or
pose as another speaker. Therefore everything that is written is also read back:
a parser cuts the text at its control strings, and the turns it finds are compared
with the source. Where they differ, the text's control strings get a backslash
after their first character (``[\INST]``), one more than they have already, and
the parser takes one away. Texts that read back as they are stay untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import full_text

START, END = "<s>", "</s>"
#: What stands before and after a turn's text, by role.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", END), "system": ("[SYSTEM_PROMPT] ", " [/SYSTEM_PROMPT]")}
OTHER_MARKS = ("[TURN] ", " [/TURN]")
NAMES = r"/?(?:s>|(?:INST|SYSTEM_PROMPT|TURN)\])"
CONTROL = rf"[<\[]{NAMES}"


def escape(text: Column) -> Column:
    """The text with one more backslash in each control string, escaped ones included."""
    return F.regexp_replace(text, rf"([<\[])(\\*+{NAMES})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+{NAMES})", "$1$2")


def _write(role: Column, text: Column) -> Column:
    """One turn as it stands in the formatted text."""
    opening, closing = OTHER_MARKS
    written = F.concat(F.lit(opening), F.url_encode(role), F.lit("\n"), text, F.lit(closing))
    for name, (opening, closing) in MARKS.items():
        written = F.when(role == name, F.concat(F.lit(opening), text, F.lit(closing))).otherwise(written)
    return written


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, an array of (role, text), texts unescaped.

    Each control string that closes a turn gives one; its text is what stands
    since the control string before it.
    """
    controls = F.regexp_extract_all(formatted, F.lit(f"({CONTROL})"), F.lit(1))
    parts = F.arrays_zip(F.split(formatted, CONTROL, -1).alias("text"), controls.alias("control"))
    closing = {marks[1].strip(): role for role, marks in MARKS.items()} | {OTHER_MARKS[1].strip(): None}

    def turn(part: Column) -> Column:
        text, inner = part["text"], F.substring(part["text"], F.lit(2), F.length(part["text"]) - 2)
        name = F.substring_index(inner, "\n", 1)
        of_other = F.substring(inner, F.length(name) + 2, F.length(inner))
        read = F.struct(F.url_decode(name).alias("role"), unescape(of_other).alias("text"))
        for mark, role in closing.items():
            if role:
                own = F.substring(text, F.lit(2), F.length(text)) if role == "assistant" else inner
                read = F.when(part["control"] == mark, F.struct(F.lit(role).alias("role"), unescape(own).alias("text"))).otherwise(read)
        return read

    return F.transform(F.filter(parts, lambda part: part["control"].isin(*closing)), turn)


def read_loss(formatted: Column, spans: Column) -> Column:
    """The text within ``spans``, unescaped and joined: what the model is trained to say."""
    cut = F.transform(
        F.array(formatted.cast("binary")),
        lambda whole: F.transform(spans, lambda s: unescape(F.substring(whole, s["start"] + 1, s["end"] - s["start"]).cast("string"))),
    )
    return F.array_join(F.element_at(cut, 1), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation: (conv_id, formatted, loss_spans).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``loss_spans`` holds the byte range (end exclusive, in UTF-8)
    of each assistant text, for a loss mask.

    Turns are taken in the order of ``turn``, those without a number last, and
    equal numbers by role and written text. A repeated row is a turn of its own. A null
    text or role counts as empty. Turns without a ``conv_id`` form one
    conversation. An empty table gives no rows. A conversation is one text in
    the end, so it has to fit in a task's memory.
    """
    role, text = F.col("role"), F.col("text")
    plain = _write(role, text)
    same = F.coalesce(read_turns(plain) == F.array(F.struct("role", "text")), F.lit(False))
    written = (
        turns.select("conv_id", "turn", full_text("role").alias("role"), full_text("text").alias("text"))
        .withColumn("written", F.when(same, plain).otherwise(_write(role, escape(text))))
        .withColumn("source", F.xxhash64("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "written")
    end = F.sum(F.octet_length("written").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) + len(START)
    part = F.struct("end", "written", "source", (role == "assistant").alias("learnt"))
    whole = written.withColumn("end", end).groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))

    before, after = (len(mark) for mark in MARKS["assistant"])
    span = F.transform(
        F.filter("parts", lambda p: p["learnt"]),
        lambda p: F.struct(
            (p["end"] - F.octet_length(p["written"]) + before).cast("int").alias("start"), (p["end"] - after).cast("int").alias("end")
        ),
    )
    joined = whole.select(
        "conv_id",
        F.concat(F.lit(START), F.array_join("parts.written", "")).alias("formatted"),
        span.alias("loss_spans"),
        F.col("parts.source").alias("source"),
    )
    # No control string can reach across two turns, so turns that read back alone do so together; this makes sure.
    found = F.transform(read_turns(F.col("formatted")), lambda t: F.xxhash64(t["role"], t["text"]))
    checked = F.when(found == F.col("source"), F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation doesn't read back")))
    return joined.select("conv_id", checked.alias("formatted"), "loss_spans")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what the formatted texts say when read back, all and under the loss mask."""
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
