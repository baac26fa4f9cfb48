"""Compare distributed searches with brute force, using tiles small enough to exercise every code path."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators.search import approximate, sparse
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import create_local_table
from tests.brute_force import (
    connected_components,
    dense_scores,
    random_sparse_vectors,
    top_k_per_query,
    sparse_scores,
)
from tests.support import assert_rows, measured, collect_sorted_rows

PAIRS_SCHEMA = "query_id bigint, match_id bigint"


def _random_pairs(left, right, fraction: float) -> set[tuple]:
    rng = random.Random(0)
    return {(a, b) for a in left for b in right if rng.random() < fraction}


class TestSparse:
    VECTORS = random_sparse_vectors(1, 90, weights=(-1, 0, 1, 1, 2, 4))
    SCORES = sparse_scores(VECTORS, VECTORS)

    @pytest.fixture(
        params=[(50, 5, 256), (10_000, 5, 2), (10_000, 1000, 256)],
        ids=["shards and common terms", "too many common terms", "no common terms"],
    )
    def postings(self, spark, request, monkeypatch):
        for name, value in zip(
            ["POSTINGS_PER_SHARD", "COMMON_HOLDERS", "HEAD_TERMS"], request.param
        ):
            monkeypatch.setattr(sparse, name, value)
        monkeypatch.setattr(sparse, "COMMON_PRODUCTS", 1)
        rows = [
            (key, term, weight)
            for key, vector in self.VECTORS.items()
            for term, weight in vector.items()
        ]
        return create_local_table(spark, rows, "id bigint, term bigint, weight double")

    def test_nearest(self, spark, postings):
        excluded = _random_pairs(self.VECTORS, self.VECTORS, 0.3)
        excluded_with_duplicates = create_local_table(
            spark, [*excluded, *excluded, (1, 2)], PAIRS_SCHEMA
        )
        actual = sparse.nearest(
            postings,
            postings,
            4,
            skip_self=True,
            excluded=excluded_with_duplicates,
            min_shared=2,
        )
        candidates = [
            row
            for row in self.SCORES
            if row[0] != row[1] and row[:2] not in excluded and row[3] >= 2
        ]
        assert_rows(actual, top_k_per_query(candidates, 4))

    def test_pairs_above(self, postings):
        expected = [
            row for row in self.SCORES if row[0] < row[1] and round(row[2], 9) >= 0.5
        ]
        assert_rows(sparse.pairs_above(postings, 0.5), expected)

    def test_links_above_preserves_connected_components(self, postings):
        pairs = [
            row[:2]
            for row in self.SCORES
            if row[0] < row[1] and round(row[2], 9) >= 0.8
        ]
        edges = collect_sorted_rows(sparse.links_above(postings, 0.8))
        assert connected_components(edges) == connected_components(pairs)
        assert len(edges) < len(pairs) or sparse.COMMON_HOLDERS > len(self.VECTORS)

    def test_nearest_within_groups(self, spark, postings):
        queries = _random_pairs(range(4), self.VECTORS, 0.3) | {
            (2, key) for key in self.VECTORS
        }
        members = _random_pairs([3, 2, 1, 9], self.VECTORS, 0.4)
        expected = []
        for group in range(4):
            scores = [
                row[:3]
                for row in self.SCORES
                if (group, row[0]) in queries and (group, row[1]) in members
            ]
            expected += [(group, *row) for row in top_k_per_query(scores, 4)]
        queries_df = create_local_table(
            spark, queries, "group_id bigint, query_id bigint"
        )
        members_df = create_local_table(
            spark, members, "group_id bigint, match_id bigint"
        )
        assert_rows(
            sparse.nearest_within_groups(postings, postings, 4, queries_df, members_df),
            expected,
        )


def test_shuffle_scales_linearly_with_skewed_term(spark, no_broadcast):
    def measure_shuffle(size: int) -> tuple[int, int]:
        terms = "array(id + 10, -1 - id div 4, if(id % 3 = 0, 0, id + 1000000))"
        postings = spark.range(size).selectExpr("id", f"explode({terms}) AS term")
        postings = materialize(
            postings.selectExpr("*", "0.5 + pmod(hash(id, term), 1000) / 1e4 AS weight")
        )
        with measured(spark) as metrics:
            assert (
                sparse.nearest(postings, postings, 3, skip_self=True).count()
                == 3 * size
            )
        return metrics.shuffled_rows, metrics.shuffled_bytes

    assert all(
        large < 5 * small
        for small, large in zip(measure_shuffle(6000), measure_shuffle(24_000))
    )


def _texts_with_many_frequent_terms(spark, size: int):
    terms = "array_distinct(transform(sequence(1, 20), place -> pmod(xxhash64(id, place), 400)))"
    postings = spark.range(size).selectExpr("id", f"explode({terms}) AS term")
    return materialize(
        postings.selectExpr("*", "0.2 + pmod(hash(id, term), 1000) / 5e4 AS weight")
    )


def test_nearest_does_not_shuffle_every_pair_with_shared_terms(spark, monkeypatch):
    monkeypatch.setattr(sparse, "COMMON_HOLDERS", 50)
    monkeypatch.setattr(sparse, "COMMON_PRODUCTS", 1)
    postings = _texts_with_many_frequent_terms(spark, 2000)
    with measured(spark) as metrics:
        assert sparse.nearest(postings, postings, 3, skip_self=True).count() == 3 * 2000
    assert metrics.shuffled_rows < 4 * postings.count()


@pytest.mark.parametrize("size", [300, 3000])
def test_approximate_text_search_expands_to_meet_target_accuracy(spark, size):
    rng = random.Random(size)
    documents = [rng.sample(range(60), 5) for _ in range(size)]
    rows = [
        (key, term, 5**-0.5) for key, terms in enumerate(documents) for term in terms
    ]
    postings = materialize(
        create_local_table(spark, rows, "id bigint, term bigint, weight double")
    )
    doc_term_matrix = np.array(
        [np.isin(np.arange(60), terms) for terms in documents], float
    )
    exact_score_sum = np.sort(doc_term_matrix @ doc_term_matrix.T / 5, axis=1)[
        :, -4:-1
    ].sum()
    actual = approximate.text_neighbors(postings, 3, accuracy=0.9, champions=2)
    assert sum(row[2] for row in collect_sorted_rows(actual)) >= 0.9 * exact_score_sum


def test_text_search_on_zipfian_terms_is_accurate_without_champion_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse, "POSTINGS_PER_SHARD", 8000)
    monkeypatch.delattr(sparse, "nearest_by_keys")
    mask = np.random.default_rng(0).random((800, 2000)) < 5 / np.arange(6, 2006)
    vectors = mask * (1 + np.log(801 / (1 + mask.sum(axis=0))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    postings = materialize(
        spark.createDataFrame(
            pa.table([*mask.nonzero(), vectors[mask]], ["id", "term", "weight"])
        )
    )
    scores = vectors @ vectors.T - np.eye(800)
    query, match, score, _ = zip(
        *collect_sorted_rows(approximate.text_neighbors(postings, 3))
    )
    assert (
        score == pytest.approx(scores[query, match])
        and len(set(zip(query, match))) == len(score) == 3 * 800
    )
    assert sum(score) >= approximate.ACCURACY * np.sort(scores)[:, -3:].sum()


@pytest.mark.parametrize("size", [400, 4000])
def test_approximate_dense_search_expands_to_meet_target_recall(spark, size):
    queries, corpus = np.random.default_rng(size).normal(size=(2, size, 6))
    schema = "id bigint, vector array<double>"
    no_exclusions = create_local_table(spark, [], PAIRS_SCHEMA)
    tables = [
        create_local_table(spark, enumerate(vectors.tolist()), schema)
        for vectors in (queries, corpus)
    ]
    exact_pairs = {
        (query, match)
        for query, row in enumerate(np.argsort(-queries @ corpus.T)[:, :5])
        for match in row
    }
    actual = approximate.dense_nearest(
        *tables, 5, no_exclusions, 0.95, delegates=10, shortlist_length=10
    )
    assert len(
        {row[:2] for row in collect_sorted_rows(actual)} & exact_pairs
    ) >= 0.95 * len(exact_pairs)


def _dense_vectors(seed: int, count: int) -> dict[int, list]:
    """Generate random vectors, of which a third are duplicates and one is the zero vector."""
    matrix = np.random.default_rng(seed).normal(size=(count, 4)).astype(np.float32)
    matrix[::3], matrix[1] = matrix[0], 0
    return dict(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), count), matrix.tolist())
    )


class TestDense:
    QUERIES, CORPUS = _dense_vectors(1, 70), _dense_vectors(2, 200)
    # One query excludes the entire corpus, and another excludes all but two vectors.
    EXCLUDED = (
        _random_pairs(QUERIES, CORPUS, 0.1)
        | _random_pairs(list(QUERIES)[2:3], CORPUS, 1)
        | _random_pairs(list(QUERIES)[4:5], list(CORPUS)[2:], 1)
    )
    SCORES = dense_scores(QUERIES, CORPUS, EXCLUDED)

    @pytest.fixture
    def tables(self, spark):
        vector_dfs = (
            create_local_table(spark, vectors.items(), "id bigint, vector array<float>")
            for vectors in (self.QUERIES, self.CORPUS)
        )
        return *vector_dfs, create_local_table(spark, self.EXCLUDED, PAIRS_SCHEMA)

    def test_approximate_search_returns_full_top_k_with_exact_scores_and_high_recall(
        self, tables
    ):
        queries, corpus, excluded = tables
        actual = collect_sorted_rows(
            approximate.dense_nearest(
                queries, corpus, 5, excluded, delegates=25, shortlist_length=30
            )
        )
        exact = top_k_per_query(self.SCORES, 5)
        exact_scores = {row[:2]: row[2] for row in self.SCORES}
        assert sorted(actual) == sorted(top_k_per_query([row[:3] for row in actual], 5))
        assert len(actual) == len(exact)
        assert [row[2] for row in actual] == pytest.approx(
            [exact_scores[row[:2]] for row in actual], abs=1e-8
        )
        assert len(
            {row[:2] for row in actual} & {row[:2] for row in exact}
        ) > 0.75 * len(exact)


def test_partition_count_is_multiple_of_default_parallelism(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sparse, "POSTINGS_PER_SHARD", 100)
    vectors = spark.range(100 * cores + 50).selectExpr(
        "id", "id div 2 AS term", "1D AS weight"
    )
    candidates = sparse.contenders(vectors, vectors, 1, skip_self=True)
    assert candidates.rdd.getNumPartitions() % cores == 0
    assert_rows(
        candidates,
        [(query_id, query_id ^ 1, 1.0, 1) for query_id in range(100 * cores + 50)],
    )
