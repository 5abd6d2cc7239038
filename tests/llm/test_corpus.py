"""Corpus operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import fingerprints, lines, mixing, near_copies, personal_data, pieces, quality, repeats, token_files

SCHEMA = "doc_id long, text string, source string, n_words long, size long, _doc string"
WORDS = ["the", "of", "store", "Bread", "milk", "über", "日本", "price,", "sold.", "and", "to", "weekly", "stock", "x"]


def prose(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    texts = [None, "", " \t\n", "one", prose(rnd, 4000), "a" * 5000]
    long = prose(rnd, 120)
    # Made-up copies, edits and personal data.
    texts += [long, long, long.replace("milk", "cream", 1), "Intro. " + long, long + "\n" + long]
    texts += [prose(rnd, 60) + "\n" + f"Printed on page {k} of the weekly list\n" + prose(rnd, 30) for k in range(8)]
    texts += ["write to a.b@mail.example.com or +1 (017) 555-7713", "card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256", "x@y a@b.c%d@e.f 1.2.3.4.5"]
    return [(k, t, None if k % 7 == 0 else f"s{k % 3}", 1, 1, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    for r in quality.ledger(docs).collect():
        text, own = texts[r.doc_id], words(texts[r.doc_id])
        seen = collections.Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {k + j for k in range(len(own) - 4) if seen[tuple(own[k : k + 5])] > 1 for j in range(5)}
        full = [line for line in text.split("\n") if words(line)]
        want = (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_policies_and_ablation(docs):
    rows = quality.ledger(docs).collect()
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {r.doc_id for r in rows if r.failed_rules & quality.mask("standard") == 0}
    assert quality.keep_good(docs).columns == docs.columns
    for r in quality.ablation(quality.ledger(docs), "standard").collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        assert (r.failing, r.failing_alone) == (sum(bool(x.failed_rules & bit) for x in rows), sum(x.failed_rules == bit for x in rows))


def test_mix_meets_targets(spark):
    rnd = random.Random(2)
    data = [(k, prose(rnd, rnd.randint(1, 30)), rnd.choice(["a", "b", None, "c"]), 0, 0, "") for k in range(600)] + [(900, None, "empty", 0, 0, "")]
    docs = spark.createDataFrame(data, SCHEMA)
    source = {r[0]: r[2] for r in data}
    rows = mixing.mix(docs).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 30 for s, t in target.items())
    assert sorted(rows) == sorted(mixing.mix(docs).collect())
    assert mixing.take_mix(docs).count() == sum(r.repeats for r in rows)


def test_no_document_is_taken_too_often(spark):
    # A small source that the mix takes as often as it may, with many texts that have no words.
    rows = [(k, "a b c", "large") for k in range(200)] + [(1000 + k, "" if k % 10 else "a b", "small") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix(docs, weights=(1, 9)).agg(F.max("repeats")).first()[0] == 3
    assert mixing.take_mix(docs, weights=(1, 9)).groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3


def test_pieces_equal_the_library(docs, rows, model):
    import sentencepiece

    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.codec(model)
    rnd = random.Random(1)
    parts = ["a", "the ", "  ", "\n", "\t", "é", "日", "😀", "▁", "http://www", "==", "\x00", "</s>", "Ж", "ﬁ"]
    for text in [r[1] or "" for r in rows] + ["".join(rnd.choices(parts, k=9)) for _ in range(3000)]:
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    got = {r.doc_id: r for r in pieces.token_digests(docs, model).collect()}
    ids = library.encode(rows[4][1])
    assert got[4].n_tokens == len(ids) and got[4].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got[0].n_tokens == 0


def test_token_files(docs, model, scratch, monkeypatch):
    encoded = pieces.encode_documents(docs, model)
    token_files.write_token_files(encoded, f"{scratch}/tokens", 2)
    found = token_files.count_tokens(token_files.read_token_files(docs.sparkSession, f"{scratch}/tokens"), 2).collect()
    assert sorted(r.n_tokens for r in found) == sorted(len(r.ids) for r in encoded.collect())
    assert sorted(r.document for r in found) == list(range(len(found)))


def test_token_files_are_packed_without_python(spark, scratch, monkeypatch):
    import numpy as np

    ids = [[0, 1, 127, 128, 255, 256, 32767, 32768, 65535], [], [7]]
    rows = spark.createDataFrame([(x,) for x in ids], "ids array<int>").coalesce(1)
    with monkeypatch.context() as patch:
        patch.delattr(type(rows), "mapInArrow")
        token_files.write_token_files(rows, f"{scratch}/packed", 2)
    content = b"".join(bytes(r.content) for r in token_files.read_token_files(spark, f"{scratch}/packed").orderBy("path").collect())
    assert np.frombuffer(content, "<u2").tolist() == [i for x in ids for i in [*x, 2]]


def test_token_stream_crosses_files(spark):
    import numpy as np

    stream = [[5, 6], [7, 2, 2, 8], [], [9, 2, 4]]
    files = spark.createDataFrame([(f"f{k}", bytearray(np.array(x, "<u2").tobytes())) for k, x in enumerate(stream)], "path string, content binary")
    found = sorted(token_files.count_tokens(files, 2).collect())
    assert [(r.document, r.start, r.n_tokens) for r in found] == [(0, 0, 3), (1, 4, 0), (2, 5, 2), (3, 8, 1)]


def test_repeats_match_brute_force(docs, rows):
    got, seen = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        assert bytes(got[doc_id].kept) == bytes(b for b, g in zip(data, gone) if not g)


def linked_groups(rows):
    """By comparing all pairs: each document's runs of five words, and the smallest id that it reaches by links."""
    sets = {r[0]: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words((r[1] or "").lower())) else set() for r in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sets, group


def test_near_copies_match_brute_force(docs, rows):
    sets, group = linked_groups(rows)
    found = near_copies.near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    alike = lambda a, b: a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert {r.doc_id: r.n_links for r in found} == {a: sum(bool(alike(a, b)) for b in sets) for a in sets}
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == set(group.values())


def test_components(spark):
    rnd = random.Random(8)
    chain, star = [(k, k + 1) for k in range(300)], [(1000, 1000 + k) for k in range(1, 200)]
    loose = [(2000 + rnd.randrange(200), 2000 + rnd.randrange(200)) for _ in range(110)]
    edges, group = [*chain, *star, *loose, (5, 5), (9, 8)], {}
    for a, b in edges:
        group.setdefault(a, {a}), group.setdefault(b, {b})
        if group[a] is not group[b]:
            group[a] |= group[b]
            group |= {k: group[a] for k in group[b]}
    found = near_copies.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: min(own) for k, own in group.items() if len(own) > 1}
    assert len(found) == len({r.node for r in found})
    assert near_copies.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_copies_linked_only_by_shared_edits(spark):
    rnd = random.Random(5)
    base, rows = prose(rnd, 60).split(), []
    for k in range(150):  # made-up copies, most of them too far from the original
        edits = set(rnd.sample(range(0, 60, 4), rnd.choice((1, 2, 3, 3, 4))))
        rows.append((k, " ".join(f"edit{i}" if i in edits else w for i, w in enumerate(base))))
    rows += [(200 + k, " ".join(f"w{k // 2}x{i}" for i in range(9 + k % 2))) for k in range(40)]  # short pairs, 5 of 6 runs shared
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == linked_groups(rows)[1]


def test_groups_joined_by_a_single_link(spark):
    rnd, rows, want = random.Random(3), [], {}
    for world in range(120):  # made-up groups of edited copies, each with words of its own, and texts that hold parts of them
        base, own = [f"w{world}x{i}" for i in range(60)], []
        for k in range(14):
            edits = set(rnd.sample(range(0, 60, 6), rnd.choice((1, 2, 3, 3, 4))))
            own.append((world * 100 + k, " ".join(f"e{world}y{i}" if i in edits else w for i, w in enumerate(base))))
        own += [(world * 100 + 20 + k, " ".join(f"o{world}p{k}z{i}" if i // 14 == k else w for i, w in enumerate(base))) for k in range(4)]
        rows += own
        want |= linked_groups(own)[1]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_links_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)  # so that a small group takes several blocks
    base = [f"w{i}" for i in range(100)]
    rows = [(k, " ".join(base[:k] + [f"edit{k}"] + base[k + 1 :])) for k in range(40)]  # made-up copies, all linked with one another
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_recurring_lines_keep_the_first(docs):
    got = {r.doc_id: r for r in lines.drop_recurring_lines(docs).collect()}
    printed = [k for k, r in got.items() if r.text and "Printed on page" in r.text]
    assert printed == [11] and got[12].n_dropped == 1
    assert got[6].n_dropped == got[7].n_dropped == 0  # copies of a document aren't boilerplate
    assert got[0].text is None


def test_whole_notices_go_whatever_else_repeats(spark):
    rnd = random.Random(8)
    notice = "Printed for the weekly store meeting\nDo not copy or sell\nAsk the desk for more"
    own = lambda k: f"{prose(random.Random(k), 3)} {k} {prose(rnd, 40)}"
    texts = [f"{own(k)}\n{notice}\n{own(k + 100)}" for k in range(40)]
    # Made-up near copies of one document, each with a line of its own. They hold the notice, too.
    body = [f"{prose(random.Random(k), 3)} body{k} {prose(rnd, 20)}".replace("milk", "x") for k in range(12)]
    texts += ["\n".join([*body[:6], f"copy made by clerk{k}x", *body[6:], notice]) for k in range(60)]
    texts += ["one line that stands alone"] * 5
    got = [r.text for r in lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got[0] == texts[0]
    assert got[1:40] == [t.replace(notice + "\n", "") for t in texts[1:40]]
    assert all(set(body) <= set(t.split("\n")) and "Do not copy" not in t for t in got[40:100])
    assert got[100:] == texts[100:]


def test_anchors_match_plain_python(spark):
    symbols = lambda text: re.findall(r"[\u3400-\u9FFF]|[^\x20\x09-\x0D\u3400-\u9FFF]+", text)
    texts = ["", " \n", "one", "a b", "a b c d", "a a a a a a a", prose(random.Random(3), 300)]
    filled = [[None] * 4 + symbols(t) + [None] * 4 for t in texts]
    table = spark.createDataFrame(list({p for own in filled[2:] for p in zip(own, own[1:])}), "a string, b string")
    word = lambda c: F.when(F.col(c).isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(c))
    rank = {(r.a, r.b): r.h for r in table.select("a", "b", F.xxhash64(word("a"), word("b")).alias("h")).collect()}
    rank[None, None] = -math.inf
    for r in fingerprints.anchors(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "found").collect():
        ranks = [rank[p] for p in zip(filled[r.doc_id], filled[r.doc_id][1:])] if r.doc_id > 1 else []
        assert [v.place for v in r.found] == [k for k in range(len(ranks) - 3) if min(ranks[k : k + 4]) in (ranks[k], ranks[k + 3])]


def test_short_texts_keep_likeness_after_an_edit(spark):
    texts = ["alpha beta gamma delta", "alpha beta gamma delta epsilon", "alpha x gamma delta", "zeta eta theta iota", "日本語の本", "日本語の本屋"]
    found = fingerprints.anchors(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "found")
    own = found.select("doc_id", fingerprints.steps(F.col("found")).alias("s"))
    pairs = own.join(own.select(F.col("doc_id").alias("other"), F.col("s").alias("t")), F.col("doc_id") < F.col("other"))
    got = {(r.doc_id, r.other): r.near for r in pairs.select("doc_id", "other", fingerprints.likeness(F.col("s"), F.col("t")).alias("near")).collect()}
    assert 0 < got[0, 1] < 1 and 0 < got[0, 2] < 1 and 0 < got[4, 5] < 1
    assert got[0, 3] == got[3, 4] == 0


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows) and got[6].fingerprint == got[7].fingerprint and got[6].near_next == 1.0
    text, after = rows[4][1], rows[5][1]
    cut = len(text) // 4
    assert got[4].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert 0.5 < got[4].near_edited < 1 and got[4].near_next < 0.1


def test_fingerprints_of_long_texts_show_small_changes(spark):
    text = [f"w{k}" for k in range(4000)]
    edited = [*text[:2000], "edit", *text[2001:]]  # a made-up edit of one word
    got = fingerprints.compare_with_edits(spark.createDataFrame([(0, " ".join(text)), (1, " ".join(edited))], "doc_id long, text string")).collect()
    assert len({r.fingerprint for r in got}) == 2 and all(0.99 < r.near_next < 1 for r in got)
    assert all(len(r.fingerprint) > 24 * 1000 for r in got)


def test_strict_personal_data(docs, rows):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    got = {r.doc_id: r.strict for r in personal_data.find_personal_data(docs).collect()}
    for doc_id, text, *_ in rows:
        want = [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text or "") if m[0] != "10.0.0.256"]
        if "4111 1111 1111 1111" in (text or ""):
            want.append((5, 24, "card"))
        assert got[doc_id] == ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(want))


def test_trees_learn_from_all_proposals(spark):
    # Made-up numbers, none of which passes a strict check.
    found = F.concat(F.lit("555 "), F.lpad(F.col("id").cast("string"), 6, "0"))
    proposals = spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), found.alias("found"))
    examples = personal_data._examples(proposals)
    assert examples.agg(F.count_distinct("doc_id"), F.sum("label")).first()[:] == (21_000, 0.0)
