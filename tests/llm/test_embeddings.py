from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from reelrank.llm.embeddings import (
    QuantizationSettings,
    Quantizer,
    find_near_duplicate_vectors,
)
from reelrank.sources.tables import create_local_table
from tests.llm.support import min_node_by_component, with_clashing_columns
from tests.support import assert_rows


def table(spark, rows):
    return with_clashing_columns(
        create_local_table(
            spark, rows, "vec_id bigint, embedding array<float>, label int"
        )
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, unit_vectors: np.ndarray, cosine) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def brute_force_edges(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    return [
        *map(
            tuple,
            np.argwhere(
                np.triu(
                    (unit_vectors @ unit_vectors.T >= 0.93)
                    & (labels[:, None] == labels),
                    1,
                )
            ).tolist(),
        )
    ]


def test_cosine_estimates_are_unbiased_with_expected_stddev():
    rng = np.random.default_rng(0)
    quantizer = Quantizer(seed=1)
    base_vectors = normalize_rows(rng.normal(size=(3000, 40)))
    codes, factors = quantizer.encode(quantizer.rotate(base_vectors))
    errors = (
        np.diag(
            quantizer.estimate(
                quantizer.rotate(random_vectors_at_cosine(rng, base_vectors, 0.93)),
                codes,
                factors,
            )
        )
        - 0.93
    )
    z_scores = errors / quantizer.spread(factors, 64, 0.93)
    assert abs(z_scores.mean()) < 0.06 and z_scores.std() == pytest.approx(1, abs=0.06)


def test_edges_match_brute_force_and_degenerate_rows_are_singletons(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    centers = normalize_rows(rng.normal(size=(20, 24)))[rng.integers(0, 20, 300)]
    vectors = random_vectors_at_cosine(
        rng, centers, rng.uniform(0.9, 1, (300, 1))
    ) * rng.uniform(0.1, 9, (300, 1))
    vectors[::3], labels = vectors[0], rng.integers(0, 2, 300)
    edges = brute_force_edges(vectors, labels)
    degrees = Counter(np.ravel(edges).tolist())
    roots = min_node_by_component(range(300), edges)

    rows = list(zip(range(300), vectors.tolist(), labels.tolist()))
    degenerate_rows = [
        (None, 0),
        ([], 0),
        ([0.0] * 24, 0),
        ([1.0, None], 0),
        ([1.0, math.nan], 0),
        ([math.inf, 1.0], 0),
    ]
    degenerate_rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [*degenerate_rows, (rows[0][1], None)] * 2 + [([1.0], 0)], 300
        )
    ]
    expected = [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in [*range(300), 0]
    ]
    result = find_near_duplicate_vectors(
        table(spark, rows + rows[:1] + degenerate_rows),
        settings=QuantizationSettings(cell_size=60),
    )
    assert_rows(
        result, expected + [(vec_id, 0, vec_id, True) for vec_id, *_ in degenerate_rows]
    )


def test_small_cells_preserve_recall_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(
                rng, base_vectors, rng.uniform(0.92, 0.94, (1000, 1))
            ),
        ]
    )
    expected_edges = set(brute_force_edges(vectors, np.zeros(2000)))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result = find_near_duplicate_vectors(
        table(spark, rows), settings=QuantizationSettings(cell_size=60)
    ).collect()
    actual_edges = {(row.component_id, row.vec_id) for row in result if not row.kept}
    assert actual_edges <= expected_edges and len(actual_edges) >= 0.97 * len(
        expected_edges
    )
    assert sum(row.n_links for row in result) == 2 * len(actual_edges)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
