"""Mixing sources to target weights by thresholds on a hash of the document id.

Each source gets a target number of words. A document is taken a whole number
of times; the part that whole repeats leave over goes to the documents with
the smallest hashes. The threshold on the hash comes from histograms: words
are summed per source and hash bucket, the bucket in which the budget runs
out is found, and only that bucket is divided further. No document is sorted,
and a repeated run takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import full_text, words
from shelfcast.sources.tables import materialize

# Bits of the hash that each histogram reads, and how many histograms follow one another.
# A source has at most 2^BITS buckets at a time, however many documents it has.
BITS, LEVELS = 10, 5
SOURCE = ["no_source", "source"]


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to rows of (no_source, source, source_size).

    Sources in order (by code point, the null source last) take ``weights`` in
    turn and share the sum of all sizes. A target stops at ``max_repeats``
    times its source's size; what is above goes to the other sources by
    weight. All windows here hold one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(*SOURCE)) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "full_at", max_repeats * F.col("source_size") / F.col("weight")
    )
    # Sources fill up in the order of full_at. The level is the words per unit of
    # weight once all sources before this one are full.
    order = Window.orderBy("full_at", *SOURCE)
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = F.coalesce(F.sum(max_repeats * F.col("source_size")).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight).withColumn(
        "place", F.row_number().over(order)
    )
    first_open = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)
    return levels.withColumn("_first", first_open).select(
        *SOURCE,
        "source_size",
        F.least(
            F.coalesce(F.col("_first.level"), F.col("full_at")) * F.col("weight"), (max_repeats * F.col("source_size")).cast("double")
        ).alias("target"),
    )


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents fill its ``budget`` (words)."""
    # prefix: the leading hash bits of the bucket in which the budget runs out.
    found = budgets.select(*SOURCE, "budget", F.lit(0).cast("long").alias("prefix"))
    upto = F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("bucket"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("draw", BITS * (LEVELS - level))
        inside = sized.withColumn("bucket", bucket).withColumn("prefix", F.shiftright("bucket", BITS)).join(found.select(*SOURCE, "prefix", "budget"), [*SOURCE, "prefix"])
        histogram = inside.groupBy(*SOURCE, "budget", "bucket").agg(F.sum("size").alias("words")).withColumn("upto", upto)
        crossed = histogram.where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
        found = crossed.select(
            *SOURCE, (F.col("budget") - (F.col("upto") - F.col("words"))).alias("budget"), F.col("bucket").alias("prefix"), "words"
        )
        # One row per source. Written, its size is known, so the next join need not shuffle the documents.
        found = materialize(sized.sparkSession, found, "mix_thresholds")
    # The last bucket is taken whole if that comes closer to the budget.
    return found.select(*SOURCE, (F.col("prefix") + F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)).alias("below"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words; 0 for a
    null text), ``source_size``, ``target`` (words of its source in the mix),
    ``repeats`` and ``taken`` = repeats * size. Rows that share a ``doc_id``
    are taken alike. A source without words has target 0. An empty table
    gives no rows.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - BITS * LEVELS)
    sized = docs.select(
        "doc_id",
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.size(words(full_text("text"))).cast("long").alias("size"),
        draw.alias("draw"),
    )
    # The texts are read once; the histograms then read these narrow rows.
    sized = materialize(docs.sparkSession, sized, "mix")
    totals = sized.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = materialize(docs.sparkSession, targets, "mix_targets")
    budgets = targets.where("source_size > 0").select(*SOURCE, (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    plan = materialize(docs.sparkSession, targets.join(_thresholds(sized, budgets), SOURCE, "left"), "mix_plan")
    repeats = F.least(F.col("whole") + F.when(F.col("draw") < F.col("below"), 1).otherwise(0), F.lit(max_repeats))
    return sized.join(plan, SOURCE).select(
        "doc_id", "size", "source_size", "target", (repeats * F.col("size")).alias("taken"), repeats.alias("repeats")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    Documents without a ``doc_id`` cannot be addressed and are left out.
    """
    plan = mix(docs, weights, max_repeats).select("doc_id", F.col("repeats").alias("_repeats")).where("_repeats > 0").dropDuplicates(["doc_id"])
    named = docs.select("doc_id", F.struct(*docs.columns).alias("_doc"))
    return named.join(plan, "doc_id").select(F.explode(F.array_repeat("_doc", F.col("_repeats").cast("int"))).alias("_doc")).select("_doc.*")
