"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from shelfcast.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, size long, place int"
NOTICE = "Printed for the weekly store meeting"


def prose(seed: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeioubcdlmnrst") for _ in range(rnd.randint(3, 8))) for _ in range(80)) + "."


@pytest.fixture(scope="module")
def texts():
    clean = {k: prose(k) for k in range(20)}
    noticed = {k: f"{prose(k)}\n{NOTICE}\n{prose(k + 100)}" for k in range(20, 30)}
    copies = {30: clean[0], 31: clean[0] + " more", 32: clean[1]}
    return clean | noticed | copies | {40: None, 41: "", 42: "# # # # # # # # # # # #", 43: "buy now " * 50}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns have names that the stages use themselves.
    return spark.createDataFrame([(k, t, "en", None if k % 5 == 0 else f"s{k % 2}", 1, 2, 3, 4) for k, t in texts.items()], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_bad_documents_go_and_clean_ones_stay(spark, docs, texts):
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.schema == docs.schema and ids(kept) == [k for k in texts if k < 40]


def test_notices_go(spark, docs, texts):
    got = corpus_pipeline.recurring_lines(spark, docs, "")
    assert got.columns == docs.columns
    want = {k: t.replace(NOTICE + "\n", "") if t and k > 20 else t for k, t in texts.items()}
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_one_copy_stays(spark, docs):
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    left = set(ids(got))
    assert len(left & {0, 30, 31}) == len(left & {1, 32}) == 1 and set(range(2, 30)) <= left


def test_mixed_documents_keep_their_texts(spark, docs, texts):
    got = corpus_pipeline.weighted_sources(spark, docs, "")
    assert got.columns == docs.columns
    assert all(r.text == texts[r.doc_id] for r in got.collect()) and ids(got)


def test_tokens_read_back(spark, docs, texts):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = corpus_pipeline.token_ids(spark, docs, "").collect()
    assert {r.doc_id: list(r.ids) for r in got} == {k: library.encode(t or "") for k, t in texts.items()}


def test_stages_without_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
