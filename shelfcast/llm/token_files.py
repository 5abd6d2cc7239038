"""Counting tokens per document in flat token files.

A token file is a plain run of 16-bit ids. Documents follow one another, each
closed by a separator id, and nothing tells where they lie. Each file is
scanned in blocks for the separator with one vector comparison. A document can
begin in one block and end in another; a prefix scan over the blocks' totals
(one small row each) gives every block its offset and the separator before it,
and so stitches such documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import materialize

WIDTH = np.dtype("<u2")
BLOCK = 1 << 20  # tokens


def write_token_files(encoded: DataFrame, path: str, separator: int) -> None:
    """Writes the ``ids`` of each row, closed by ``separator``, to flat files under ``path``.

    Spark's text writer puts the separator's two bytes after every row, so
    they must be valid UTF-8 (any id below 128 is).
    """

    # Packed without Python: a second worker beside the encoder's would double the processes of each task.
    low_byte_first = lambda i: F.lpad(F.hex(F.shiftleft(i.bitwiseAND(255), 8) + F.shiftright(i, 8)), 4, "0")
    packed = F.unhex(F.array_join(F.transform("ids", low_byte_first), ""))
    end = np.array([separator], WIDTH).tobytes().decode()
    encoded.select(packed.cast("string").alias("value")).write.option("lineSep", end).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as rows of (path, content). Spark holds a file in one row, so files stay below 2 GB."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def count_tokens(files: DataFrame, separator: int) -> DataFrame:
    """Tokens per document of the stream that ``files`` form in the order of their paths.

    Returns ``document`` (its number in the stream, from 0), ``start`` (the
    offset of its first token) and ``n_tokens`` (without the separator).
    Separators in a row enclose documents of 0 tokens. Tokens after the last
    separator are a document of their own. Empty or no files give no rows; an
    odd last byte of a file is ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                data = content.as_buffer()
                tokens = np.frombuffer(data, WIDTH, len(data) // WIDTH.itemsize) if data is not None else np.empty(0, WIDTH)
                for k, at in enumerate(range(0, len(tokens), BLOCK)):
                    block = tokens[at : at + BLOCK]
                    ends = np.flatnonzero(block == separator)
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path.as_py(), "block": k, "length": len(block), "ends": ends}],
                        pa.schema([("path", pa.string()), ("block", pa.int32()), ("length", pa.int64()), ("ends", pa.list_(pa.int64()))]),
                    )

    spark = files.sparkSession
    scanned = files.select("path", "content").mapInArrow(scan, "path string, block int, length long, ends array<long>")
    blocks = materialize(spark, scanned, "token_blocks")
    # One row per block of a million tokens: few enough for one ordered window.
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.select("path", "block", "length", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last"))
    offsets = totals.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        "path",
        "block",
        "offset",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.coalesce(F.max(F.col("offset") + F.col("last")).over(before), F.lit(-1)).alias("open_since"),
    )
    placed = blocks.join(offsets, ["path", "block"])
    closed = placed.select("first", "offset", "open_since", "ends", F.posexplode("ends").alias("k", "end")).select(
        (F.col("first") + F.col("k")).alias("document"),
        F.when(F.col("k") == 0, F.col("open_since") + 1).otherwise(F.col("offset") + F.get("ends", F.greatest(F.col("k") - 1, F.lit(0))) + 1).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"),
    )
    stream = placed.agg(
        F.sum(F.size("ends")).alias("document"),
        (F.coalesce(F.max(F.col("offset") + F.get("ends", F.size("ends") - 1)), F.lit(-1)) + 1).alias("start"),
        F.max(F.col("offset") + F.col("length")).alias("end"),
    )
    return closed.unionByName(stream.where("end > start")).select("document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
