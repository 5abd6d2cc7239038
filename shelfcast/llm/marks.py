"""Keeping only documents that are marked, before their texts are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23  # bits of the bitmap: one megabyte, however many documents there are


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)) + 1


def split_marked(texts: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits ``texts`` (doc_id, text) into those whose id may be among ``ids`` (doc_id) and those whose id is not.

    Ids are marked in a bitmap of fixed size. Some others share their bits, so
    a join must follow; it then shuffles few texts that it doesn't need.
    """
    slot = _slot("doc_id")
    rows = ids.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros(SLOTS, np.uint8)
    for row in rows:
        own = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        bits[(row.at - 1) * len(own) : row.at * len(own)] = own
    marks = texts.sparkSession.sparkContext.broadcast(np.packbits(bits).tobytes())

    def choose(wanted: int):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.unpackbits(np.frombuffer(marks.value, np.uint8))
            for batch in batches:
                yield batch.filter(pa.array(bits[batch.column(2).to_numpy() - 1] == wanted)).select([0, 1])

        return texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(keep, "doc_id long, text binary")

    return choose(1), choose(0)
