"""Quality rules kept as a ledger: one bit per failed rule, beside the measurements.

Every rule is evaluated once per document. A policy is a named set of rules;
applying one is a bitwise AND, so policies can change, and be compared,
without reading a text again. :func:`ablation` tells what each rule of a
policy adds, from counts per combination of failed rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import SPACES, full_text, words

# Words in a window when looking for repetition inside a text.
WINDOW = 5

# Each rule states when a document fails. The order fixes the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "basic": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """Adds the measurements that the rules read to ``docs`` (columns of the same names are replaced).

    A null text counts as empty and measures 0 throughout. Windows of words
    are compared by 64-bit hashes within their own text.
    """
    kept = [c for c in docs.columns if not c.startswith("_q_")]
    text = full_text("text")
    split = docs.select(*kept, words(text).alias("_q_words"), F.split(text, "\n").alias("_q_lines"))
    hashed = split.select(
        "*",
        F.transform("_q_words", lambda w: F.xxhash64(w)).alias("_q_hash"),
        F.filter("_q_lines", lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0).alias("_q_full"),
        F.array_join("_q_words", "").alias("_q_joined"),
    )
    h = F.col("_q_hash")
    windows = hashed.withColumn(
        "_q_windows",
        F.when(
            F.size(h) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    g = F.col("_q_windows")
    # Only texts that repeat a window need the sorted windows, where equal ones are neighbours.
    ordered = windows.withColumn(
        "_q_sorted",
        F.when(
            F.size(F.array_distinct(g)) < F.size(g),
            F.sort_array(F.transform(g, lambda v, i: F.struct(v.alias("v"), i.alias("i")))),
        ),
    )
    s = F.col("_q_sorted")
    found = ordered.withColumn(
        "_q_starts",
        F.sort_array(
            F.transform(
                F.filter(s, lambda x, j: (x.v == F.get(s, j + 1).v) | ((j > 0) & (x.v == F.get(s, F.greatest(j - 1, F.lit(0))).v))),
                lambda x: x.i,
            )
        ),
    )
    starts = F.col("_q_starts")
    covered = F.aggregate(
        F.transform(starts, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - x, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    joined = F.col("_q_joined")
    measures = {
        "n_words": F.size("_q_words").cast("long"),
        "word_chars": F.length(joined).cast("long"),
        "n_symbols": (F.length(joined) - F.length(F.regexp_replace(joined, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_capitals": (F.length(joined) - F.length(F.regexp_replace(joined, r"[A-Z]+", ""))).cast("long"),
        "n_lines": F.size("_q_full").cast("long"),
        "n_dup_lines": (F.size("_q_full") - F.size(F.array_distinct("_q_full"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }
    return found.select(*[c for c in kept if c not in measures], *[v.alias(k) for k, v in measures.items()])


def ledger(docs: DataFrame) -> DataFrame:
    """Adds the measurements and ``failed_rules``, a bit mask with one bit per rule of :data:`RULES`."""
    bits: Column = F.lit(0).cast("long")
    for k, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    # The row id keeps Spark from copying the measurements into filters on this
    # column, which would work them out anew for every word.
    return measure(docs).withColumn("failed_rules", F.when(F.monotonically_increasing_id() >= 0, bits))


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a document of the ledger breaks no rule of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does, from a ledger.

    One row per rule: ``failing`` documents that break it, and ``failing_alone``,
    those that would be kept without it. The documents are first counted per
    combination of failed rules, of which there are few.
    """
    broken = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)).cast("long"))
    combos = rows.groupBy(broken.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        combos.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failing_alone"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The documents that pass ``policy``, with their own columns."""
    named = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("text"))
    return ledger(named).where(passes(policy)).select("_doc.*")
