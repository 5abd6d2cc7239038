"""Token alignment against plain Python on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from shelfcast.llm import alignment, pieces

# Made up: a special token's string, white space of all kinds, characters that no piece spells, and a mark that pieces use for a space.
TEXTS = [None, "", " ", "x", "The weekly price list.\n\n  Milk<|endoftext|> 日本 😀é", "a" * 3000, " \t\r\n" * 50, "one▁two", "</s>[INST]", "The", "The"]


@pytest.fixture(scope="module")
def files():
    return tuple(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(3)
    long = " ".join(rnd.choice(["price", "of", "Milk,", "über", "4.50", "unbelievably"]) for _ in range(9000))
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate([*TEXTS, long])], "doc_id long, text string, n_a int")


def plain_tokens(files, text):
    """Both tokenizers' ids and token ends, by their own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(files[0].decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    own = alignment.aligner(*files)
    spelt_a = [own.tokens_a[i] for i in a]
    spelt_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    if not text or {b"".join(spelt_a), b"".join(spelt_b)} != {(" " + text).encode()}:
        return [], [], [], []
    return a, b, np.cumsum(list(map(len, spelt_a))).tolist(), np.cumsum(list(map(len, spelt_b))).tolist()


def groups_of(a, b, ends_a, ends_b):
    shared = set(ends_a) & set(ends_b)
    sides = []
    for ids, ends in ((a, ends_a), (b, ends_b)):
        parts = [[]]
        for i, end in zip(ids, ends):
            parts[-1].append(i)
            if end in shared:
                parts.append([])
        sides.append(parts[:-1])
    return list(zip(*sides))


def test_links_and_groups_match_plain_python(docs, files):
    groups = {r.doc_id: groups_of(*plain_tokens(files, r.text or "")) for r in docs.collect()}
    count = collections.Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    highest = collections.Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = alignment.link_strength(docs, *files).collect()
    assert len(rows) == len(groups)
    for r in rows:
        own = groups[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own))
        assert (r.n_groups, r.n_links) == (len(own), len(own))
        assert (r.n_best, r.count_sum) == (sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links))


def test_aligned_tokens(docs, files):
    for r in alignment.align_documents(docs, *files).collect():
        text = next(x.text for x in docs.where(f"doc_id = {r.doc_id}").collect())
        own = groups_of(*plain_tokens(files, text or ""))
        starts = zip([0, *r.ends_a], r.ends_a, [0, *r.ends_b], r.ends_b)
        assert [(r.ids_a[i:j], r.ids_b[k:m]) for i, j, k, m in starts] == own


def test_long_texts_are_dealt_to_several_lanes(monkeypatch):
    rnd = np.random.default_rng(1)
    ends = [np.unique(np.append(rnd.integers(1, 5000, 2000), [1000, 5000])) for _ in range(2)]
    last = np.flatnonzero(np.isin(ends[0], [1000, 5000]))
    want = [np.isin(ends[0], ends[1]), np.isin(ends[1], ends[0])]
    for lane in (1, 7, 100, 10**6):
        monkeypatch.setattr(alignment, "LANE_TOKENS", lane)
        for found, right in zip(alignment.merge_in_lockstep(*ends, last), want):
            assert (found == right).all()


def test_no_documents(spark, files):
    assert alignment.link_strength(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
