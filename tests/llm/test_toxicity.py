from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql.functions import col, when

from reelrank.llm import queries
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.toxicity import (
    Examples,
    TrainingSettings,
    fit_non_negative_pu,
    fit_toxicity,
    score_toxicity,
)
from reelrank.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_toxic_text,
    random_text,
    read_sample_rows,
)
from tests.support import assert_rows, data_dir


def test_detects_toxic_texts_in_unlabelled_data(spark):
    rng = random.Random(9)
    texts = (
        [random_toxic_text(rng, 80) for _ in range(100)]
        + [random_text(rng, 80) for _ in range(400)]
        + EDGE_CASE_TEXTS
    )
    docs = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (-1, f"{random_text(rng, 9000)} {random_toxic_text(rng, 3000)}"),
        ],
    )
    positive_ids = create_local_table(
        spark, zip([*range(40), 0, None, 777]), "doc_id bigint"
    )
    model = fit_toxicity(docs, positive_ids, 0.2, TrainingSettings(max_unlabelled=450))
    scored = score_toxicity(docs, model).collect()
    assert sorted(row.doc_id for row in scored if row.predicted) == [-1, 0, *range(100)]
    assert len(scored) == len(texts) + 2 and all(0 <= row.score <= 1 for row in scored)


def test_negative_class_risk_is_clamped_at_zero():
    # Each toxic example has a unique feature, which an uncorrected PU estimator would overfit to.
    positive = Examples(50, np.arange(50), np.arange(50), np.ones(50))
    unlabelled = Examples(500, np.zeros(1, int), np.zeros(1, int), np.zeros(1))
    weights = fit_non_negative_pu(positive, unlabelled, 50, 0.3, TrainingSettings())
    assert (
        unlabelled.scores(weights).mean() - 0.3 * positive.scores(weights).mean()
        > -0.02
    )


def test_scores_are_zero_without_positive_examples(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    empty_ids = create_local_table(spark, [], "doc_id bigint")
    assert_rows(
        score_toxicity(docs, fit_toxicity(docs, empty_ids, 0.1)),
        [(n, 0.0, 0) for n in range(len(EDGE_CASE_TEXTS))],
    )
    assert score_toxicity(
        docs.limit(0), fit_toxicity(docs.limit(0), empty_ids, 0.0)
    ).isEmpty()


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(spark):
    labels = dict(read_sample_rows(data_dir("sf0.1"), "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    model = queries.train_toxicity_model(docs, labels)
    flipped_model = queries.train_toxicity_model(docs.repartition(5), flipped_labels)
    assert len(model.vocabulary) and all(map(np.array_equal, model, flipped_model))
