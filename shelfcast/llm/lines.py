"""Line deduplication by log templates.

Boilerplate lines often differ in a few fields only: a date, a number, a name.
A tree of fixed depth groups lines by their number of words and their first
words; within a leaf, the words that many lines have at the same place are
constant and the others are fields. A line with its fields left open is a
template, and templates that recur across documents are dropped, except where
they occur first.

Copies of a whole document repeat all its lines, too, but that is left to
document deduplication: a group of copies counts as one document, however large
it is. To tell copies, each document draws a few of its lines, long ones more
often than short ones, by a hash that is the same everywhere. Copies draw the
same lines, and documents that merely share a notice mostly draw others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import full_text, words
from shelfcast.sources.tables import materialize

DEPTH = 3  # leading words that choose a leaf
FIELD = "<*>"
DRAWS = ["draw1", "draw2", "draw3"]


def _masked(word: Column) -> Column:
    """Words with digits are fields from the start."""
    return F.when(word.rlike("[0-9]"), F.lit(FIELD)).otherwise(word)


def _draw(lines: Column | str, seed: int) -> Column:
    """One of a document's lines, by its start; the chance of each grows with its number of words."""
    share = lambda x: (F.pmod(F.xxhash64(x.start, F.lit(seed)), F.lit(1 << 31)) + 1) / (1 << 31)
    return F.array_min(F.transform(lines, lambda x: F.struct((-F.ln(share(x)) / x.n).alias("rank"), x.start.alias("start"))))["start"]


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with words: doc_id, place, line, leaf and the document's draws."""
    start = lambda w: F.xxhash64(F.transform(F.slice(w, 1, DEPTH), _masked))
    split = F.transform(F.split(full_text("text"), "\n"), lambda line, i: F.struct(i.alias("place"), line.alias("line"), words(line).alias("words")))
    known = lambda x: F.struct(F.size(x.words).alias("n"), start(x.words).alias("start"))
    placed = docs.where("doc_id is not null").select(
        "doc_id",
        F.transform(F.filter(split, lambda x: F.size(x.words) > 0), lambda x: F.struct(x.place, x.line, known(x).alias("known"))).alias("placed"),
    )
    drawn = placed.select("doc_id", "placed", *[_draw(F.col("placed.known"), k).alias(name) for k, name in enumerate(DRAWS)])
    # An inner explode would make Spark filter for texts with lines first, and so
    # work out every line's leaf once per line.
    rows = drawn.select("doc_id", *DRAWS, F.explode_outer("placed").alias("x")).where("x is not null")
    return rows.select("doc_id", *DRAWS, "x.place", "x.line", F.xxhash64("x.known.n", "x.known.start").alias("leaf"))


def _count_documents(rows: DataFrame, *keys: str) -> DataFrame:
    """How many documents hold each key, copies counted once, and the first occurrence: (keys, documents, first).

    Documents merge if they agree in a draw, one draw after another. Copies with
    edits differ in few of them, so next to none are left apart in the end.
    """
    for k, draw in enumerate(DRAWS):
        rows = rows.groupBy(*keys, draw).agg(*[F.min(other).alias(other) for other in DRAWS[k + 1 :]], F.min("first").alias("first"))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("first"))


def recurring_lines(docs: DataFrame, min_documents: int = 3, likeness: float = 0.7) -> DataFrame:
    """The lines to drop, as (doc_id, place); ``place`` counts a text's lines from 0.

    A template recurs if ``min_documents`` documents hold it, copies of a
    document counted once. Its first occurrence (smallest doc_id, then place)
    stays. At least ``likeness`` of a template's words are constant; other
    lines are templates of their own.
    """
    spark = docs.sparkSession
    lines = _lines(docs)
    # A leaf has at least as many first draws as any of its templates has documents.
    leaves = lines.select("leaf", DRAWS[0]).distinct().groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf")
    # Written first, so that Spark knows its size: while it is small, no text is shuffled here.
    shared = lines.join(materialize(spark, leaves, "line_leaves"), "leaf", "left_semi")
    masked = F.array_join(F.transform(words(F.col("line")), _masked), " ")
    shared = materialize(spark, shared.select("doc_id", "place", "leaf", *DRAWS, masked.alias("line")), "lines")

    # From here on, equal lines of documents with equal draws are one row.
    seen = materialize(spark, shared.groupBy("leaf", "line", *DRAWS).agg(F.min(F.struct("doc_id", "place")).alias("first")), "line_kinds")
    kinds = seen.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n"))
    tokens = kinds.select("leaf", "line", "n", F.posexplode(F.split("line", " ")).alias("at", "word"))
    constant = tokens.groupBy("leaf", "at", "word").agg(F.sum("n").alias("support")).where(F.col("support") >= min_documents)
    open_word = F.when(F.col("support").isNull(), F.lit(FIELD)).otherwise(F.col("word"))
    templates = (
        tokens.join(constant, ["leaf", "at", "word"], "left")
        .groupBy("leaf", "line")
        .agg(F.sort_array(F.collect_list(F.struct("at", open_word.alias("word")))).alias("words"))
        .withColumn("fixed", F.size(F.filter("words", lambda x: x.word != FIELD)))
        .select(
            "leaf",
            "line",
            F.when(F.col("fixed") >= likeness * F.size("words"), F.array_join("words.word", " ")).otherwise(F.col("line")).alias("template"),
        )
    )
    templated = materialize(spark, seen.join(templates, ["leaf", "line"]), "line_templates")
    counts = _count_documents(templated, "template", "leaf").where(F.col("documents") >= min_documents)
    dropped = templated.select("leaf", "line", "template").distinct().join(counts, ["template", "leaf"]).select("leaf", "line", "first")
    return (
        shared.join(dropped, ["leaf", "line"])
        .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") != F.col("first.place")))
        .select("doc_id", "place")
    )


def drop_recurring_lines(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_dropped``, how many went.

    Every row stays, with an empty text if nothing is left. Null texts stay
    null. Rows without a doc_id are kept as they are. Repeated rows are
    treated alike. ``rules`` are those of :func:`recurring_lines`.
    """
    places = recurring_lines(docs, **rules).groupBy("doc_id").agg(F.collect_set("place").alias("_places"))
    places = materialize(docs.sparkSession, places, "dropped_lines")
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_places", i)), "\n")
    return (
        docs.drop("n_dropped", "_places")
        .join(places, "doc_id", "left")
        .withColumn("text", F.when(F.col("_places").isNotNull(), left).otherwise(F.col("text")))
        .withColumn("n_dropped", F.coalesce(F.size("_places"), F.lit(0)).cast("long"))
        .drop("_places")
    )
