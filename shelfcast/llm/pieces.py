"""SentencePiece BPE encoding by a table of last pieces, and decoding.

BPE builds a word by merging neighbours, best pair first. The pieces it ends
with have a useful property: each prefix of a word has its own encoding, and
the last piece of that encoding is unique. So a word is encoded in one pass.
An automaton reports every piece that ends at each character; the one that
can stand next to the last piece of the prefix before it is stored; then the
pieces are read off backwards from the end. Work grows with the length of a
word, not with its square, so very long words are no trouble.

Texts fall apart into units that no piece spans, and units repeat often, so
each worker keeps the ones it has seen.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import full_text

SPACE = "▁"  # the mark that pieces carry for a space
KEPT_UNITS = 600_000  # units a worker remembers before it starts afresh


class PieceCodec:
    """Encodes and decodes as the SentencePiece BPE model in ``model`` (the bytes of its file) does.

    For models that leave text as it is (no normalising), put a space before
    it, and spell unknown characters as bytes. Other models raise ValueError.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        if spm.encode("AＡ  b ", out_type=str) != spm.encode("AＡ  b", out_type=str) + [SPACE] or spm.decode(spm.encode(" Ａ")) != " Ａ":
            raise ValueError("only models that leave the text as it is are supported")
        self.score: dict[str, float] = {}
        self.id: dict[str, int] = {}
        self.bytes = [-1] * 256
        self.shown: list[str | int] = []  # what an id decodes to: text, or one byte
        for i in range(spm.get_piece_size()):
            piece = spm.id_to_piece(i)
            if spm.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                byte = int(piece[1:-1], 16)
                self.shown.append(chr(byte) if byte < 128 else byte)
            elif spm.is_control(i) or spm.is_unknown(i):
                self.shown.append("" if spm.is_control(i) else spm.decode([i]))
            else:
                self.id[piece], self.score[piece] = i, spm.get_score(i)
                self.shown.append(piece.replace(SPACE, " "))
        if -1 in self.bytes:
            raise ValueError("the model has no pieces for bytes")
        self.high_bytes = frozenset(self.bytes[128:])
        self.spaced = frozenset(i for piece, i in self.id.items() if piece[0] == SPACE)
        self.automaton = ahocorasick.Automaton()
        for piece in self.id:
            if self._merge(piece) == [piece]:  # a piece that merging can't reach never occurs
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Neighbouring characters that occur within some piece; anywhere else a text can be cut.
        self.joined = frozenset(piece[k : k + 2] for piece in self.id for k in range(len(piece) - 1))
        if any(pair[1] == SPACE != pair[0] or "\n" in pair for pair in self.joined):
            raise ValueError("the model has pieces that span words or lines")
        self.units = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.seen: dict[str, tuple[int, ...]] = {}

    def _merge(self, text: str) -> list[str]:
        """Merges the characters of a short text, best pair first, the leftmost of equals."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                s = score.get(parts[k] + parts[k + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stand_together(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of two pieces gives these two again."""
        if len(self.pairs) > 4 * KEPT_UNITS:
            self.pairs.clear()
        known = self.pairs[pair] = self._merge(pair[0] + pair[1]) == list(pair)
        return known

    def _encode_known(self, part: str) -> list[int]:
        """Encodes a part whose characters are all pieces."""
        last: list[str | None] = [None] * (len(part) + 1)
        last[0] = ""
        pairs = self.pairs
        for end, piece in self.automaton.iter(part):
            if last[end + 1] is None:
                before = last[end + 1 - len(piece)]
                if before is None:
                    continue
                if before:
                    pair = (before, piece)
                    known = pairs.get(pair)
                    if not (self._stand_together(pair) if known is None else known):
                        continue
                last[end + 1] = piece
        ids, end = [], len(part)
        while end:
            piece = last[end]
            ids.append(self.id[piece])
            end -= len(piece)
        return ids[::-1]

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        cuts = [k for k, pair in enumerate(map(add, unit, unit[1:]), 1) if pair not in self.joined]
        ids: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(unit)], strict=True):
            part = unit[start:end]
            known = self.seen.get(part)
            if known is None:
                known = tuple(self._encode_known(part) if part[0] in self.id else [self.bytes[b] for b in part.encode()])
                if len(part) < 40:
                    self.seen[part] = known
            ids += known
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; none for the empty text."""
        if not text:
            return []
        units, seen = self.units.findall(SPACE + text.replace(" ", SPACE)), self.seen
        if len(seen) > KEPT_UNITS:
            seen.clear()
        for unit in set(units).difference(seen):
            seen[unit] = self._encode_unit(unit)
        return list(chain.from_iterable(map(seen.__getitem__, units)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``. Byte pieces that don't form a character become U+FFFD, one each."""
        ids = list(ids)
        shown = list(map(self.shown.__getitem__, ids))
        if not self.high_bytes.isdisjoint(ids):
            parts, run = [], bytearray()
            for x in [*shown, ""]:
                if isinstance(x, int):
                    run.append(x)
                    continue
                if run:
                    parts.append(_utf8(bytes(run)))
                    run.clear()
                parts.append(x)
            shown = parts
        text = "".join(shown)
        # The space that encoding put before the text.
        first = next((i for i in ids if self.shown[i] != ""), None)
        return text[1:] if first in self.spaced else text


def _utf8(run: bytes) -> str:
    try:
        return run.decode()
    except UnicodeDecodeError:
        out, k = [], 0
        while k < len(run):
            for n in (1, 2, 3, 4):
                try:
                    out.append(run[k : k + n].decode())
                    k += n
                    break
                except UnicodeDecodeError:
                    pass
            else:
                out.append("�")
                k += 1
        return "".join(out)


_codecs: dict[str, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of ``model``, built once in each worker."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encodes whole texts: (doc_id, ids), in row order. A null or empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # half a megabyte

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                part = batch.slice(k, 64)
                ids = pa.array([own.encode(t) for t in part.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), full_text("text").alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encodes and decodes whole texts, and returns digests of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by commas) and ``decoded_sha256`` (of the
    decoded text in UTF-8). A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # half a megabyte

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        decimal = [str(i) for i in range(len(own.shown))]
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), full_text("text").alias("text")).mapInArrow(digest, schema)
