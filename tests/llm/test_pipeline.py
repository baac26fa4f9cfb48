from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelrank.llm.queries import SENTENCEPIECE_MODEL_FILE
from reelrank.llm.tables import SCHEMAS, resolve_tokenizer_path
from reelrank.sources.tables import create_local_table
from tests.llm.support import (
    apply_random_edits,
    random_toxic_text,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, stop_before_publishing

# Fake credential for testing.
SECRET = "password=hunter2hunter2"


def write_corpus(spark, corpus_dir, **rows_by_table) -> str:
    for name in ("documents", "labels", "benchmark"):
        create_local_table(
            spark, rows_by_table.get(name, []), SCHEMAS[name]
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(13)
    texts = dict(
        enumerate(
            [random_text(rng, 120) for _ in range(160)]
            + [random_toxic_text(rng, 100) for _ in range(40)]
        )
    )
    contaminated_text = f"{random_text(rng, 50)} | {random_text(rng, 30)}"
    return texts | {
        201: texts[1],
        202: apply_random_edits(rng, texts[2], 1),
        203: contaminated_text,
        204: f"é {SECRET}!",
        205: None,
        206: "",
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[3], (None, "no id", None, None, None)],
        labels=[(doc_id, None, int(doc_id >= 160)) for doc_id in range(0, 200, 2)]
        + [(1, None, None), (None, 1, 1)],
        benchmark=[(1, texts[203].split(" | ")[1])],
    )


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, texts, folder, tmp_path
):
    with stop_before_publishing("secrets"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    result = corpus_pipeline.run(spark, folder, str(tmp_path))

    remaining_ids = set(texts)
    for name, dropped_ids in {
        "toxicity": range(160, 200),
        "near_duplicates": [201, 202],
        "decontamination": [203],
    }.items():
        stage_df, remaining_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), remaining_ids - set(dropped_ids)
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {row.doc_id for row in stage_df.collect()} - {None} == remaining_ids
    masked = "é password=[SECRET]!"
    assert_rows(
        spark.read.parquet(f"{tmp_path}/secrets").filter("doc_id = 204"),
        [(204, masked, None, "web", 20)],
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    encoded = {
        doc_id: reference_tokenizer.encode((texts | {204: masked})[doc_id] or "")
        for doc_id in remaining_ids
    }
    assert_rows(result, [(doc_id, ids, len(ids)) for doc_id, ids in encoded.items()])


def test_stages_pass_extra_columns_through(spark, folder):
    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert (
            result.columns == docs.columns
            and result.filter("doc_id = 7").collect()
            == docs.filter("doc_id = 7").collect()
        )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
