"""Alignment of two tokenizers' tokens over the same text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE model. Both
cut the same bytes, at different places. Wherever a token of A and a token of
B end at the same byte, the text can be cut for both: between two such places
lies a group, the smallest piece that both spell with whole tokens, and the two
tokens that end there are linked.

All documents of a batch are merged in lockstep. One state vector holds, for
each document, a pointer into its A tokens and one into its B tokens. Each
step compares all pairs of token ends at once, records the places that meet,
moves every pointer that lags, and drops the documents that are finished. A
long text is dealt to several places of the vector, each starting right after
a place where tokens of both end, so the number of steps does not grow with the
longest text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.pieces import SPACE
from shelfcast.llm.text import full_text
from shelfcast.sources.tables import materialize

BATCH_BYTES = 2 << 20  # text merged at a time; a longer text is a batch of its own
LANE_TOKENS = 4096  # tokens of one text that one place of the state vector handles, about
#: How byte-level BPE splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Encodes as the byte-level BPE in a tokenizer's JSON file does, special tokens read as plain text.

    Only files whose ids follow the order of their merges are supported;
    others raise ValueError.
    """

    def __init__(self, definition: bytes):
        import tiktoken

        model = json.loads(definition)["model"]
        # Printable characters stand for themselves, the other bytes for characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if all(c in byte for c in token)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if any(x >= y for x, y in zip(merged, merged[1:])):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self.encode = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token


class PieceEncoder:
    """Encodes as the SentencePiece model in ``model`` (the bytes of its file) does."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode = pieces.encode
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ]


def linkable_pairs(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """All pairs of ids whose tokens can end at the same byte, as sorted numbers ``id_a * len(b) + id_b``.

    One token must be an ending of the other, so there are at most as many
    pairs as both vocabularies have bytes, whatever the corpus.
    """
    ids_a: dict[bytes, list[int]] = {}
    ids_b: dict[bytes, list[int]] = {}
    for tokens, ids in ((a, ids_a), (b, ids_b)):
        for i, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(i)
    found = {i * len(b) + j for i, token in enumerate(a) for k in range(len(token)) for j in ids_b.get(token[k:], ())}
    found |= {i * len(b) + j for j, token in enumerate(b) for k in range(len(token)) for i in ids_a.get(token[k:], ())}
    return np.array(sorted(found), np.int64)


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the tokens of A and of B that end where one of the other ends.

    ``ends_a`` and ``ends_b`` are the tokens' ends, counted through all texts
    of a batch, and ``last_a`` the place of each text's last A token. Every
    text has tokens, and ends where both of its last tokens end.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    a, b = _lane_starts(ends_a, ends_b, last_a)
    stop = np.append(a[1:], len(ends_a))
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        meet = at_a == at_b
        cut_a[a[meet]] = True
        cut_b[b[meet]] = True
        a += at_a <= at_b
        b += at_b <= at_a
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return cut_a, cut_b


def _lane_starts(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers to start from: at each text's start, and at about every LANE_TOKENS-th token behind a common end."""
    at = np.union1d(np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS), last_a)
    open_ = np.arange(len(at))
    while len(open_):  # move on to the next common end; a text's last token is one
        ends = ends_a[at[open_]]
        open_ = open_[ends_b[np.searchsorted(ends_b, ends)] != ends]
        at[open_] += 1
    at = np.unique(at)[:-1]
    starts = np.append(0, at + 1)
    return starts, np.append(0, np.searchsorted(ends_b, ends_a[at]) + 1)


@dataclass
class Aligned:
    """The tokens of a batch of texts, end to end, and where both tokenizers cut.

    ``counts_a``, ``counts_b`` and ``groups`` give the number of tokens and
    of groups of each text.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray
    counts_a: np.ndarray
    counts_b: np.ndarray
    groups: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        self.a = ByteLevelEncoder(byte_level)
        self.b = PieceEncoder(piece_model)
        self.tokens_a, self.tokens_b = self.a.tokens, self.b.tokens
        self.size_a = np.array(list(map(len, self.tokens_a)), np.int64)
        self.size_b = np.array(list(map(len, self.tokens_b)), np.int64)
        # What a token adds to the digest's text: its id, and what separates it from the next.
        parts = [f"{i}{mark}" for n, marks in ((len(self.tokens_a), ",|"), (len(self.tokens_b), ",;")) for i in range(n) for mark in marks]
        self.parts = np.array(parts, "S").view(np.uint8).reshape(len(parts), -1)

    def align(self, texts: Sequence[str]) -> Aligned:
        """Aligns ``texts``. An empty text, and one whose tokens don't give its bytes back, has no tokens."""
        ids_a, ids_b = [], []
        for text in texts:
            own_a, own_b = (self.a.encode(" " + text), self.b.encode(text)) if text else ([], [])
            whole = (" " + text).encode()
            if b"".join(map(self.tokens_a.__getitem__, own_a)) != whole or b"".join(map(self.tokens_b.__getitem__, own_b)) != whole:
                own_a, own_b = [], []
            ids_a.append(np.array(own_a, np.int32))
            ids_b.append(np.array(own_b, np.int32))
        counts_a, counts_b = (np.array(list(map(len, ids)), np.int64) for ids in (ids_a, ids_b))
        a, b = np.concatenate([*ids_a, np.empty(0, np.int32)]), np.concatenate([*ids_b, np.empty(0, np.int32)])
        if not len(a):
            none = np.empty(0, bool)
            return Aligned(a, b, none, none, counts_a, counts_b, np.zeros(len(texts), np.int64))
        last_a = np.cumsum(counts_a)[counts_a > 0] - 1
        cut_a, cut_b = merge_in_lockstep(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), last_a)
        groups = np.diff(np.append(0, np.cumsum(cut_a))[np.append(0, np.cumsum(counts_a))])
        return Aligned(a, b, cut_a, cut_b, counts_a, counts_b, groups)

    def digests(self, x: Aligned) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        # A token's place in the writing: its own place, and all tokens of the other side that come before it.
        before_b = np.append(0, np.flatnonzero(x.cut_b) + 1)
        through_a = np.flatnonzero(x.cut_a) + 1
        place_a = np.arange(len(x.ids_a)) + before_b[np.cumsum(x.cut_a) - x.cut_a]
        place_b = np.arange(len(x.ids_b)) + through_a[np.cumsum(x.cut_b) - x.cut_b]
        row = np.empty(len(place_a) + len(place_b), np.int64)
        row[place_a] = 2 * x.ids_a.astype(np.int64) + x.cut_a
        row[place_b] = 2 * (len(self.tokens_a) + x.ids_b.astype(np.int64)) + x.cut_b
        chars = self.parts[row]
        used = chars != 0
        ends = np.append(0, np.cumsum(used.sum(1)))[np.append(0, np.cumsum(x.counts_a + x.counts_b))].tolist()
        written = chars[used].tobytes()
        return [hashlib.sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]


_aligners: dict[str, Aligner] = {}


def aligner(byte_level: bytes, piece_model: bytes) -> Aligner:
    """The aligner of the two tokenizers, built once in each worker."""
    key = hashlib.sha256(byte_level + piece_model).hexdigest()
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_level, piece_model)
    return _aligners[key]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of (doc_id, text, size) in batches of about BATCH_BYTES of text."""
    for batch in batches:
        nth = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False)) // BATCH_BYTES
        edges = np.flatnonzero(np.diff(nth, prepend=-1, append=-1)).tolist()
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def _texts(docs: DataFrame) -> DataFrame:
    text = full_text("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("size"))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def align_documents(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """The tokens of each text by both tokenizers, and the groups that they form.

    ``byte_level`` is the content of tokenizer A's JSON file, ``piece_model``
    that of tokenizer B's model. A sees the text with a space before it, as B
    puts one there itself. Returns a row per row of ``docs``: ``doc_id``,
    ``ids_a``, ``ids_b``, and for each group the number of tokens up to its
    end, ``ends_a`` and ``ends_b``. Null and empty texts have empty lists, and
    so has a text that one of the two can't spell byte by byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece_model))  # a few megabytes

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in _batches(batches):
            x = own.align(batch.column(1).to_pylist())
            starts_a, starts_b = (np.repeat(np.cumsum(n) - n, x.groups) for n in (x.counts_a, x.counts_b))
            columns = [_lists(x.ids_a, x.counts_a), _lists(x.ids_b, x.counts_b)]
            columns += [_lists(np.flatnonzero(x.cut_a) + 1 - starts_a, x.groups), _lists(np.flatnonzero(x.cut_b) + 1 - starts_b, x.groups)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "ids_a", "ids_b", "ends_a", "ends_b"])

    return _texts(docs).mapInArrow(align, "doc_id long, ids_a array<int>, ids_b array<int>, ends_a array<int>, ends_b array<int>")


def link_strength(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """How well the links of each text agree with those of the whole corpus.

    A link's count is the number of times that its two ids are linked in all
    of ``docs``. Returns a row per row of ``docs``: ``doc_id``; ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose count is
    the highest of all pairs with the same B id, ties included; ``count_sum``
    over the links; and ``groups_sha256``, a digest of the groups. Texts
    without tokens (see :func:`align_documents`) have zeros and an empty digest.

    Texts are encoded once; their links are written to the shared folder as
    numbers of possible pairs. There are fewer such pairs than bytes in both
    vocabularies, so the table of their counts has a fixed bound and is sent to
    every worker.
    """
    spark = docs.sparkSession
    own = aligner(byte_level, piece_model)
    pairs = linkable_pairs(own.tokens_a, own.tokens_b)
    shared = spark.sparkContext.broadcast((byte_level, piece_model, pairs))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, known = shared.value
        own = aligner(first, second)
        for batch in _batches(batches):
            x = own.align(batch.column(1).to_pylist())
            links = np.searchsorted(known, x.ids_a[x.cut_a].astype(np.int64) * len(own.tokens_b) + x.ids_b[x.cut_b])
            counts = [pa.array(n, pa.int64()) for n in (x.counts_a, x.counts_b, x.groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(own.digests(x), pa.string()), _lists(links, x.groups)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
    linked = materialize(spark, _texts(docs).mapInArrow(digest, schema), "token_links")
    counted = linked.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toArrow()
    count = np.zeros(len(pairs), np.int64)
    count[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    highest = np.zeros(len(own.tokens_b), np.int64)
    np.maximum.at(highest, pairs % len(own.tokens_b), count)
    strength = spark.sparkContext.broadcast((count, count == highest[pairs % len(own.tokens_b)]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = strength.value
        for batch in batches:
            links = batch.column(5)
            ends, values = links.offsets.to_numpy(), links.values.to_numpy()
            sums = [np.diff(np.append(0, np.cumsum(x[values], dtype=np.int64))[ends]) for x in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], batch.column(3), *(pa.array(s, pa.int64()) for s in sums), batch.column(4)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return linked.mapInArrow(add_up, schema)
