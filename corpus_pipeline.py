"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, base_dir) and returns the documents for the
next, which reads them back from a written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import lines, mixing, near_copies, pieces, quality
from shelfcast.llm.text import read_documents
from shelfcast.sources.tables import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that break a rule of the standard policy."""
    return quality.keep_good(docs)


def recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes lines out of the texts that recur across documents."""
    return lines.drop_recurring_lines(docs).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes documents so that the sources have their target weights; some are repeated."""
    return mixing.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encodes the texts with the SentencePiece model in TOKENIZER_DIR: (doc_id, ids)."""
    return pieces.encode_documents(docs, pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", recurring_lines),
    ("near-copy removal", one_of_each_group),
    ("source mixing", weighted_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs all stages on the ``documents`` table under ``base_dir`` and returns the encoded corpus."""
    docs = read_documents(spark, base_dir)
    for _, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base_dir), "corpus")
    return docs
