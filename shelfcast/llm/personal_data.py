"""Finding personal data: strict patterns, and boosted trees for what they miss.

Strict patterns find e-mail and IP addresses, card and phone numbers; a match
must also pass its kind's check (such as a card number's check digit). People
write the same things in looser ways, too. Generators with high recall propose
spans for those, and gradient-boosted trees judge each by its format and by
the text before it. No labels are needed: proposals that pass a strict check
are the examples to find, also in looser spellings of the same match, and the
others are the examples to leave. The threshold is the lowest one at which
held-out proposals are selected with the wanted precision.

Strict matches always stay; the trees only add spans that touch none of them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import full_text
from shelfcast.sources.tables import materialize

# The kinds, in the order in which spans with the same start are listed. The
# look-behinds keep a search from starting anew at each character of a long run.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "loose_email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]{1,63}+){1,8}+",
    "loose_number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,30}+(?![A-Za-z0-9])",
}
CONTEXT = 24  # characters before a proposal that its features read
ASKS = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|address|reach)[^A-Za-z0-9]*$"
PRECISION = 0.98


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_digit(digits: Column) -> Column:
    """The Luhn check of card numbers."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.pmod(d.cast("int") * 2, F.lit(10)) + F.when(d >= "5", 1).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = _digits(found)
    parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    octets = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    card = F.when(F.length(digits).between(12, 19), _check_digit(digits)).otherwise(F.lit(False))
    return (
        F.when(kind == "email", F.lit(True)).when(kind == "ip", octets).when(kind == "card", card).otherwise(F.length(digits).between(9, 15))
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """All matches of all patterns: (doc_id, kind, start, end, found, before), in code points, ``end`` exclusive."""
    text = F.col("text")
    searched = docs.select("doc_id", full_text("text").alias("text")).where(text.rlike("[0-9@]|(?i)[(\\[]at[)\\]]"))
    # Between its matches a pattern splits the text, which tells where they lie.
    by_kind = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")).alias("at"),
            )
            for kind, pattern in (STRICT | LOOSE).items()
        ]
    )
    kinds = searched.select("doc_id", F.explode(by_kind).alias("k"))
    rows = kinds.select("doc_id", "k.kind", F.posexplode_outer("k.at").alias("i", "m")).where("m.found is not null")
    rows = rows.select(
        "doc_id", "kind", "i", F.length("m.gap").alias("gap"), F.expr(f"right(m.gap, {CONTEXT})").alias("before"), F.col("m.found").alias("found")
    )
    rows = materialize(docs.sparkSession, rows, "matches")
    upto = Window.partitionBy("doc_id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("found")).over(upto)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).drop("i", "gap")


def _features() -> dict[str, Column]:
    """What the trees know of a proposal: its format, and what the text before it ends with."""
    return {
        "n_digits": F.length(_digits(F.col("found"))),
        "length": F.length("found"),
        "groups": F.size(F.split("found", "[^0-9]+")),
        "longest": F.array_max(F.transform(F.split("found", "[^0-9]+"), F.length)),
        "dots": F.length(F.regexp_replace("found", r"[^.]", "")),
        "dashes": F.length(F.regexp_replace("found", r"[^-]", "")),
        "brackets": F.length(F.regexp_replace("found", r"[^(]", "")),
        "at_sign": F.col("found").rlike(r"@|(?i)[(\[]at[)\]]").cast("int"),
        "plus": F.col("found").startswith("+").cast("int"),
        "check_digit": F.when(F.length(_digits(F.col("found"))) > 0, _check_digit(_digits(F.col("found")))).otherwise(False).cast("int"),
        "asked_for": F.col("before").rlike(ASKS).cast("int"),
        "quoted": F.col("before").rlike(r"[=\"'#$]\s*$").cast("int"),
    }


def _with_features(proposals: DataFrame) -> DataFrame:
    features = _features()
    named = proposals.select("*", *[F.coalesce(v, F.lit(0)).cast("double").alias(k) for k, v in features.items()])
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(named)


def _examples(proposals: DataFrame) -> DataFrame:
    """Labelled proposals: those that pass a strict check, also without a plus sign or with the at sign spelt out, and the rest."""
    found = F.col("found")
    passes = F.lit(False)
    for kind, pattern in STRICT.items():
        passes = passes | (found.rlike(f"^(?:{pattern})$") & _valid(F.lit(kind), found))
    labelled = proposals.withColumn("label", passes.cast("double"))
    looser = labelled.where("label = 1").withColumn("found", F.regexp_replace(F.regexp_replace("found", r"^\+[0-9]{0,2} ?(?=[(0-9])", ""), "@", "(at)"))
    return labelled.unionByName(looser)


def select_proposals(proposals: DataFrame) -> DataFrame:
    """The ``proposals`` that boosted trees, fitted on three quarters of the documents, take for personal data."""
    examples = materialize(proposals.sparkSession, _with_features(_examples(proposals)), "examples")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    kinds = examples.where(~held_out).agg(F.count_distinct("label")).first()[0]
    if kinds < 2:
        return proposals.limit(0)  # nothing to tell apart
    trees = GBTClassifier(maxIter=8, maxDepth=4, maxBins=32, seed=7).fit(examples.where(~held_out))
    chance = vector_to_array("probability")[1]
    judged = trees.transform(examples.where(held_out)).select(F.round(chance, 2).alias("chance"), "label")
    # At most 101 rows: examples per rounded probability.
    steps = judged.groupBy("chance").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("chance")).collect()
    right = n = 0
    threshold = 2.0
    for step in steps:
        right, n = right + step.right, n + step.n
        if right >= PRECISION * n:
            threshold = step.chance
    return trees.transform(_with_features(proposals)).where(chance >= threshold - 0.005).select(proposals.columns)


def _listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, by start and then kind."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s.start, s.place, s.end, s.kind)))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each document.

    Returns one row per row of ``docs``: ``doc_id``; the numbers of strict
    matches ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``; ``strict``,
    their list; and ``spans``, the list of all spans. Lists are written
    kind:start:end, separated by commas. Null texts count as empty. Rows
    that share a doc_id must share their text.
    """
    place = F.array_position(F.array(*map(F.lit, STRICT)), F.col("kind"))
    found = find_matches(docs)
    found = materialize(docs.sparkSession, found, "spans")
    strict = found.where(F.col("kind").isin(*STRICT) & _valid(F.col("kind"), F.col("found"))).select("doc_id", "kind", "start", "end")
    chosen = select_proposals(found.where(F.col("kind").isin(*LOOSE)))
    text = F.col("found")
    kind = (
        F.when(F.col("kind") == "loose_email", "email")
        .when(text.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
        .when(F.length(_digits(text)) >= 12, "card")
        .otherwise("phone")
    )
    chosen = chosen.select("doc_id", kind.alias("kind"), "start", "end")
    spans = strict.withColumn("strict", F.lit(True)).unionByName(chosen.withColumn("strict", F.lit(False)))
    # A proposal goes if a strict match, or an earlier proposal, reaches into it.
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("strict"), F.desc("end"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    next_strict = F.min(F.when(F.col("strict"), F.col("start"))).over(after)
    free = (F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")) & (F.coalesce(next_strict, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("free", free).where("strict or free").withColumn("place", place)
    listed = spans.groupBy("doc_id").agg(
        *[F.count_if(F.col("strict") & (F.col("kind") == k)).alias(f"n_{k}") for k in STRICT],
        F.collect_list(F.struct("kind", "start", "end", "place", "strict")).alias("all"),
    )
    none = F.lit(0).cast("long")
    return docs.select("doc_id").join(listed, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", none).alias(f"n_{k}") for k in STRICT],
        F.coalesce(_listed(F.filter("all", lambda s: s.strict)), F.lit("")).alias("strict"),
        F.coalesce(_listed(F.col("all")), F.lit("")).alias("spans"),
    )
