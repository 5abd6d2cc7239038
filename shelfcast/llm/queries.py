"""One job per corpus operator over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import alignment, fingerprints, lines, mixing, near_copies, personal_data, pieces, quality, repeats, whitening
from shelfcast.llm.text import read_documents


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix with weights 1, 2, 3 over the sources."""
    return mixing.mix(read_documents(spark, base_dir))


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and failed rules of each document, and whether the standard policy keeps it."""
    return quality.ledger(read_documents(spark, base_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes("basic")).alias("base_failed"),
        quality.passes("standard").alias("kept"),
        "failed_rules",
    )


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of each document, encoded and decoded with the model in TOKENIZER_DIR."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.token_digests(read_documents(spark, base_dir), model)


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(read_documents(spark, base_dir))


def line_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many lines went."""
    return lines.drop_recurring_lines(read_documents(spark, base_dir)).select("doc_id", "n_dropped", "text")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    return repeats.remove_repeats(read_documents(spark, base_dir), with_text=False)


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of each document: at least 85% of all their runs of four words in common."""
    return near_copies.near_copies(read_documents(spark, base_dir), size=4, similarity=0.85)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the strict matches."""
    found = personal_data.find_personal_data(read_documents(spark, base_dir))
    digest = F.sha2(F.col("strict").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans")


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens of each document fit together; both are read from TOKENIZER_DIR."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.link_strength(read_documents(spark, base_dir), *map(pieces.read_model, files))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four strongest whitened coordinates of each embedding."""
    return whitening.whiten(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
