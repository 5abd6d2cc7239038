"""Document fingerprints from closed syncmers.

A run of K words is an anchor (a closed syncmer) if, of the runs of S words in
it, the one with the smallest hash comes first or last. Whether a run is an
anchor depends on its own words alone, not on its surroundings, so text that
two documents share gives the same anchors in both, wherever it lies. The
fingerprint holds all anchors with their positions, so it grows with the text.

Two fingerprints are compared by their steps: an anchor together with its
distance from the one before. Shared text keeps its steps even where it has
moved, while anchors that agree by chance seldom lie equally far apart.

Both ends of a text are filled up with blanks, which come before all words, so
its first and last words always give anchors, however short it is. In scripts
without spaces, every character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import full_text
from shelfcast.operators.reports import add_position

K, S = 5, 2
# Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
SYMBOL = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"
BLANK, LOWEST = 0, -(1 << 63)


def anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the closed syncmers of column ``text`` in their order: (hash, place).

    ``place`` counts words, blanks included, before the anchor. A text without
    words, or null, has no anchors.
    """
    blanks = F.array_repeat(F.lit(BLANK).cast("long"), K - 1)
    hashes = F.transform(F.regexp_extract_all(full_text(text), F.lit(SYMBOL), F.lit(0)), lambda w: F.xxhash64(w))
    hashed = docs.withColumn("_h", F.concat(blanks, hashes, blanks))
    h = F.col("_h")
    pair = lambda i: F.when((F.get(h, i) == BLANK) & (F.get(h, i + 1) == BLANK), F.lit(LOWEST)).otherwise(F.xxhash64(F.get(h, i), F.get(h, i + 1)))
    inner = hashed.withColumn("_s", F.transform(F.sequence(F.lit(0), F.size(h) - S), pair))
    s, last = F.col("_s"), K - S
    edges = F.transform(
        F.sequence(F.lit(0), F.size(s) - last - 1),
        lambda i: F.when(
            F.least(F.get(s, i), F.get(s, i + last)) <= F.least(*[F.get(s, i + k) for k in range(1, last)]),
            F.struct(F.xxhash64(F.get(s, i), F.get(h, i + S), F.get(s, i + last)).alias("hash"), i.alias("place")),
        ),
    )
    no_words = F.size(h) == 2 * (K - 1)
    return inner.withColumn(name, F.when(no_words, F.array().cast("array<struct<hash: bigint, place: int>>")).otherwise(F.array_compact(edges))).drop("_h", "_s")


def steps(found: Column) -> Column:
    """Each anchor and its distance from the one before, as one number."""
    return F.transform(found, lambda v, i: F.hash(v["hash"], v["place"] - F.get(found, i - 1)["place"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of common steps in all steps of two texts, from 0 to 1; two texts without any are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union).cast("double")


def as_text(found: Column) -> Column:
    """Anchors as text: 16 hexadecimal digits for the hash of each, and 8 for its place."""
    return F.array_join(F.transform(found, lambda v: F.concat(F.lpad(F.hex(v["hash"]), 16, "0"), F.lpad(F.hex(v["place"]), 8, "0"))), "")


def followers(docs: DataFrame) -> DataFrame:
    """Which document follows which in the order of doc_id (the first follows the last): (doc_id, before, cut).

    ``cut`` is a quarter of the length of the document before.
    """
    ids = docs.where("doc_id is not null").select("doc_id", F.length(full_text("text")).alias("n")).groupBy("doc_id").agg(F.max("n").alias("n"))
    placed = add_position(ids, ["doc_id"], kind="long")
    total = placed.count()
    own = placed.select("doc_id", "position")
    before = placed.select(
        F.col("doc_id").alias("before"), F.floor(F.col("n") / 4).cast("int").alias("cut"), (F.col("position") % max(total, 1) + 1).alias("position")
    )
    return own.join(before, "position").drop("position")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints each document and an edited copy, and tells how alike they are.

    In the copy, the last quarter of the text gives way to the beginning of
    the next document's. Returns one row per doc_id: ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` (likeness to the copy) and ``near_next`` (to the next
    document). Null texts count as empty; rows without a doc_id are left out;
    repeated rows count once.
    """
    texts = docs.where("doc_id is not null").select("doc_id", full_text("text").alias("text"))
    linked = texts.join(followers(docs), "doc_id")
    heads = anchors(linked.select("before", F.col("text").alias("_next"), "cut"), "_next", "_a").select(
        F.col("before").alias("doc_id"), F.substring("_next", F.lit(1), F.col("cut")).alias("head"), steps(F.col("_a")).alias("next_steps")
    )
    n = F.length("text")
    edited = texts.join(heads, "doc_id").withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - F.floor(n / 4).cast("int")), F.col("head"))
    )
    both = anchors(anchors(edited, "text", "_own"), "edited", "_edited")
    done = both.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_edited")).alias("edited_fingerprint"),
        steps(F.col("_own")).alias("a"),
        steps(F.col("_edited")).alias("b"),
        "next_steps",
    )
    a, b = F.col("a"), F.col("b")
    return done.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(a, b).alias("near_edited"),
        likeness(a, F.col("next_steps")).alias("near_next"),
    ).dropDuplicates(["doc_id"])
