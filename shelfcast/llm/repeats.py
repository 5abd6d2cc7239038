"""Removing passages of 100 bytes or more that also occur earlier.

Sorting all suffixes of a corpus would put equal passages side by side. This
job sorts only suffixes at sampled places, and compares them by hashes. Of
each 100-byte string, the 48-byte string in it with the smallest hash is its
anchor, so equal passages have their anchors at equal places. Suffixes are
sorted by the hash of their anchor, then by the hash of all the text whose
100-byte strings share it, both from prefix sums of polynomial hashes:

- Where all that text is equal, every occurrence but the first is a repeat.
- Where only the anchors are equal, a passage begins or ends nearby. There, and
  only there, the 100-byte strings are compared one by one, again by hash.

A string counts as a repeat if two hashes agree, of 64 and 40 bits: that of its
anchor and one of the text around it, or two of its own from different values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.hashing import CHUNK, VALUES, PrefixHash, mix
from shelfcast.llm.marks import split_marked
from shelfcast.llm.text import full_text
from shelfcast.sources.tables import materialize

LENGTH, ANCHOR = 100, 48
CHECK_VALUES = mix(VALUES)
SPANS = "array<struct<doc_id: bigint, start: bigint, end: bigint>>"


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of its smallest (the first of equals)."""
    ranked = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    return (ranked & np.uint64(0xFFFFFF)).astype(np.int64)


def _pieces(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that hold each 100-byte string once, with their offsets."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        yield at, data[at : at + CHUNK + LENGTH - 1]


def _stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Per anchor: its hash, the hash of the text around it, and the first and last start of its 100-byte strings."""
    for at, data in _pieces(text):
        sums = PrefixHash(data)
        grams = sums.windows(ANCHOR)
        anchor = _smallest(grams, LENGTH - ANCHOR + 1)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        last = np.concatenate((first[1:], [len(anchor)])) - 1
        place = (anchor[first] - first).astype(np.uint64)  # where the anchor lies in its text
        yield grams[anchor[first]], mix(sums.of(first, last + LENGTH) + place), first + at, last + at


def _rows(keys, around, doc_ids, first, last, schema) -> Iterator[pa.RecordBatch]:
    """One row per key and text around it, for the first occurrence here; the others are repeats already."""
    order = np.lexsort((first, doc_ids, around, keys))
    keys, around, doc_ids, first, last = (x[order] for x in (keys, around, doc_ids, first, last))
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (around[1:] != around[:-1]))) if len(keys) else np.empty(0, bool)
    heads, repeats = np.flatnonzero(new), np.flatnonzero(~new)
    spans = pa.StructArray.from_arrays(
        [pa.array(doc_ids[repeats]), pa.array(first[repeats]), pa.array(last[repeats] + LENGTH)], ["doc_id", "start", "end"]
    )
    bounds = np.searchsorted(repeats, np.concatenate((heads, [len(keys)]))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(bounds), spans, mask=pa.array(bounds[1:] == bounds[:-1]))
    # Narrow values, as these rows are most of what is shuffled.
    place = (first[heads] << 7) | (last[heads] - first[heads])
    columns = [keys[heads].view(np.int64), (around[heads] >> np.uint64(24)).view(np.int64), doc_ids[heads], place]
    for batch in pa.table([*map(pa.array, columns), lists], schema=schema).to_batches(max_chunksize=50_000):
        yield batch


ROWS = f"key long, around long, doc_id long, place long, repeats {SPANS}"
ARROW_ROWS = pa.schema(
    [(n, pa.int64()) for n in ("key", "around", "doc_id", "place")]
    + [("repeats", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])))]
)


def _gather(found: list[tuple[np.ndarray, ...]], doc_ids: list[int]) -> Iterator[pa.RecordBatch]:
    if found:
        keys, around, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
        ids = np.repeat(np.array(doc_ids, np.int64), [len(x[0]) for x in found])
        yield from _rows(keys, around, ids, first, last, ARROW_ROWS)


def _few(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, which bound the memory of the arrays made from them."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        found, ids = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for part in _stretches(text.as_buffer()):
                found.append(part)
                ids.append(doc_id)
        yield from _gather(found, ids)


def _edge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each 100-byte string of the given stretches, with two hashes."""
    for batch in _few(batches):
        found, ids = [], []
        for doc_id, text, edges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            first, last = (edges.values.field(k).to_numpy() for k in (0, 1))
            for at, data in _pieces(text.as_buffer()):
                here = (first >= at) & (first < at + CHUNK)
                n = last[here] - first[here] + 1
                if not len(n):
                    continue
                starts = np.repeat(first[here] - at, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                keys = PrefixHash(data).of(starts, starts + LENGTH)
                found.append((keys, PrefixHash(data, CHECK_VALUES).of(starts, starts + LENGTH), starts + at, starts + at))
                ids.append(doc_id)
        yield from _gather(found, ids)


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows of one key side by side: adds ``repeated`` (the same text occurs earlier) and ``mixed`` (the key has different texts)."""
    by_key = Window.partitionBy("key")
    order = Window.partitionBy("key", "around").orderBy("doc_id", "place")
    told = rows.withColumn("mixed", F.min("around").over(by_key) != F.max("around").over(by_key)).withColumn(
        "repeated", F.row_number().over(order) > 1
    )
    first = F.shiftright("place", 7)
    return told.select("*", first.alias("first"), (first + F.col("place").bitwiseAND(127)).alias("last")).drop("place")


def _spans(rows: DataFrame) -> DataFrame:
    """The repeats among ``rows`` as (doc_id, start, end)."""
    own = F.when(F.col("repeated"), F.array(F.struct("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))))
    none = F.array().cast(SPANS)
    return rows.select(F.explode(F.concat(F.coalesce(own.cast(SPANS), none), F.coalesce("repeats", none))).alias("s")).select("s.*")


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """``text`` without the spans, the number of bytes removed, and of runs."""
    if not len(starts):
        return text, 0, 0
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    begins, ends = starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(reach) - 1]))]
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)], strict=True))
    return kept, len(text) - len(kept), len(begins)


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Takes out each byte covered by a 100-byte string that starts earlier, too.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. All strings are judged on the input, and none spans two documents.
    Returns one row per doc_id: ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed), ``kept_sha256`` and, ``with_text``, ``kept``, the bytes left
    (a run can end within a character). Null texts count as empty; rows
    without a doc_id are left out; of rows that share one, those after the
    first count as repeats of it and one result stays.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), full_text("text").cast("binary").alias("text"))
    anchors = _repeated(texts.mapInArrow(_anchors, ROWS))
    told = materialize(docs.sparkSession, anchors.where("repeated or mixed or repeats is not null").drop("key", "around"), "repeats")
    edges = told.where("mixed and not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("edges"))
    edges = materialize(docs.sparkSession, edges, "edges")
    near_edges, _ = split_marked(texts, edges.select("doc_id"))
    strings = near_edges.join(edges, "doc_id").select("doc_id", "text", "edges").mapInArrow(_edge_strings, ROWS)
    spans = _spans(told).unionByName(_spans(_repeated(strings)))
    found = materialize(docs.sparkSession, spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated_spans")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            rows = []
            for doc_id, text, cut in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                at = [cut.values.field(k).to_numpy() for k in (0, 1)] if cut.is_valid else [np.empty(0, np.int64)] * 2
                kept, removed, runs = _without(text, *at)
                row = {"doc_id": doc_id, "n_bytes": len(text), "n_removed": removed, "n_spans": runs, "kept_sha256": hashlib.sha256(kept).hexdigest()}
                rows.append(row | ({"kept": kept} if with_text else {}))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))

    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    fields += [("kept", pa.binary())] if with_text else []
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    touched, whole = split_marked(texts, found.select("doc_id"))
    cut = touched.join(found, "doc_id", "left").select("doc_id", "text", "spans")
    return cut.unionByName(whole.withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType))).mapInArrow(clean, schema)
