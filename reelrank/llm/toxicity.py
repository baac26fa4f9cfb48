"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

No negative labels are required. Given the class prior, the risk on clean texts is estimated as the loss on
unlabelled texts minus the prior-weighted loss on toxic texts. Overfitting drives this estimate below zero, so
training takes a gradient ascent step on it whenever that happens.

The model is linear in the words and stems that are significantly more frequent in toxic texts. Feature counting
and selection run in Spark; only the selected features of the sampled texts are collected for training in NumPy.
Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log, xxhash64

from reelrank.llm.arrays import list_array, parent_indices, rebatch
from reelrank.llm.exchange import store
from reelrank.llm.texts import (
    Hashes,
    block_slices,
    select_id_and_text,
    map_texts,
    lazy_per_task,
    tokenize_alphanumeric,
)
from reelrank.sources.scratch import release

STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for sampling, feature selection and optimization.

    Training uses a deterministic, deduplicated sample of at most ``max_toxic`` and ``max_unlabelled`` texts.
    It selects the top ``max_features`` features by log-likelihood ratio, which must be at least ``min_evidence``.
    Each feature must occur in at least ``min_texts`` toxic texts and have a precision of at least
    ``min_precision``, as estimated from the two samples. ``penalty`` regularizes the weights towards their mean.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 30_000
    max_features: int = 4_000
    min_texts: int = 3
    min_precision: float = 0.4
    min_evidence: float = 4.0
    steps: int = 300
    learning_rate: float = 0.1
    penalty: float = 5e-5


class Examples(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text."""

    n_texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum. The last weight is the bias."""
        margins = (
            np.bincount(self.rows, self.values * weights[self.columns], self.n_texts)
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to the weights."""
        scores = self.scores(weights)
        margin_grads = scores * (1 - scores) / self.n_texts
        gradient = np.bincount(
            self.columns, self.values * margin_grads[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(gradient, margin_grads.sum())


class Vectorizer:
    """Vectorizes whole texts over a sorted vocabulary, with sublinear term frequency and length normalization."""

    def __init__(self, vocabulary: np.ndarray):
        self._vocabulary = vocabulary
        self._may_be_known = np.zeros(2**20, bool)
        self._may_be_known[vocabulary >> 44] = True

    def __call__(self, texts: pa.Array) -> Examples:
        hashes, sizes = _extract_features(texts)
        hits = np.flatnonzero(self._may_be_known.take((hashes >> 44).view(np.int64)))
        hits = hits[np.isin(hashes[hits], self._vocabulary)]
        rows = np.searchsorted(np.cumsum(sizes), hits, side="right")
        coords, counts = np.unique(
            rows << 32 | np.searchsorted(self._vocabulary, hashes[hits]),
            return_counts=True,
        )
        n_words = sizes[coords >> 32] / (1 + len(STEM_BYTES))
        term_weights = np.sqrt(counts) * (100 / (n_words + 50)) ** 0.25
        return Examples(len(texts), coords >> 32, coords.astype(np.int32), term_weights)


class ToxicityModel(NamedTuple):
    """A linear model: sorted feature hashes, and their weights followed by the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return a score in [0, 1], where 0.5 or above is toxic. Null or empty text gets the model's minimum score."""
        vectorize = lazy_per_task(lambda: Vectorizer(self.vocabulary))
        return map_texts(
            text,
            lambda texts: pa.array(vectorize(texts).scores(self.weights)),
            "double",
        )


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model with the documents in ``toxic_ids`` as positives and all documents as unlabelled examples.

    ``prior`` is the estimated fraction of documents that are toxic. If no feature passes selection, for example
    when there are no toxic examples, the model scores every text 0.
    """
    docs = select_id_and_text(docs)
    ids = docs.select("doc_id")
    toxic = _sample_texts(
        docs, ids.join(toxic_ids, "doc_id", "left_semi"), settings.max_toxic, seed=1
    )
    unlabelled = _sample_texts(docs, ids, settings.max_unlabelled, seed=2)
    vocabulary = _screen_features(toxic, unlabelled, prior, settings)
    weights = np.array([-np.inf])
    if len(vocabulary):
        examples = [
            _collect_examples(sample, vocabulary) for sample in (toxic, unlabelled)
        ]
        weights = fit_non_negative_pu(*examples, len(vocabulary), prior, settings)
    release(toxic, unlabelled)
    return ToxicityModel(vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` and a ``predicted`` label: 1 if the score is at least 0.5, else 0."""
    scored = select_id_and_text(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep only the documents that score below 0.5, preserving the input schema."""
    return docs.filter(model.score(col("text")) < 0.5)


def fit_non_negative_pu(
    positive: Examples,
    unlabelled: Examples,
    n_features: int,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Minimize the non-negative PU risk with sigmoid loss using Adam. Feature weights are kept non-negative."""
    weights = np.append(np.full(n_features, 0.5), np.log(prior / max(1 - prior, 1e-3)))
    momentum, variance = np.zeros((2, len(weights)))
    for step in range(1, settings.steps + 1):
        positive_score, positive_grad = positive.mean_score(weights)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += settings.penalty * (weights[:-1] - weights[:-1].mean())

        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        weights -= (
            settings.learning_rate * (1 - step / (settings.steps + 1)) * direction
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _extract_features(texts: pa.Array) -> Hashes:
    words = tokenize_alphanumeric(texts)
    feature_groups = [words.hashes.values, *map(words.stems, STEM_BYTES)]
    return Hashes(
        np.stack(feature_groups, axis=1).ravel(),
        words.hashes.sizes * len(feature_groups),
    )


def _sample_texts(
    docs: DataFrame, ids: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` IDs and return their distinct texts. The limit bounds the broadcast size."""
    sampled_ids = ids.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        sample_size
    )
    return store(
        docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select("text")
        .distinct()
    )


def _screen_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, settings: TrainingSettings
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_blocks = (
            batch["text"][block_slice]
            for batch in batches
            for block_slice in block_slices(batch["text"])
        )
        for hashes in rebatch(
            (_extract_features(texts).distinct().values for texts in text_blocks),
            2 * 10**6,
        ):
            features, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"feature": features.view(np.int64), "n": counts})

    def count_features(sample: DataFrame, count_col: str) -> DataFrame:
        return sample.mapInArrow(
            count_doc_frequencies, "feature bigint, n bigint"
        ).withColumnRenamed("n", count_col)

    counts = count_features(toxic, "seen").unionByName(
        count_features(unlabelled, "anywhere"), allowMissingColumns=True
    )
    expected = (coalesce(F.sum("anywhere"), lit(0)) + 1) * (
        max(toxic.count(), 1) / max(unlabelled.count(), 1)
    )
    counts = counts.groupBy("feature").agg(
        F.sum("seen").alias("seen"), expected.alias("expected")
    )
    observed = col("seen")
    lift = col("seen") / col("expected")
    llr = observed * log(lift) - (observed - col("expected"))
    is_predictive = (
        (observed >= settings.min_texts)
        & (prior * lift >= settings.min_precision)
        & (lift > 1)
    )
    ranked = counts.filter(is_predictive & (llr >= settings.min_evidence)).orderBy(
        llr.desc(), "feature"
    )
    return np.sort(
        ranked.limit(settings.max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _collect_examples(sample: DataFrame, vocabulary: np.ndarray) -> Examples:
    vectorize = lazy_per_task(lambda: Vectorizer(vocabulary))

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        n_texts, rows, columns, values = vectorize(texts)
        entries = pa.StructArray.from_arrays([columns, values], ["column", "value"])
        return list_array(entries, np.bincount(rows, minlength=n_texts))

    entries = map_texts(
        col("text"), to_sparse_rows, "array<struct<column: int, value: double>>"
    ).alias("cells")
    sparse_rows = (
        sample.select(xxhash64("text").alias("order"), entries)
        .toArrow()
        .sort_by("order")["cells"]
    )
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(sparse_rows).flatten()
    )
    return Examples(
        len(sparse_rows),
        parent_indices(pc.list_value_length(sparse_rows).to_numpy()),
        columns,
        values,
    )
