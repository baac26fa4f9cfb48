"""Correctness and efficiency tests for prefix-filtered searches, which skip the postings of frequent terms."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators.search import postings, prefixes
from tests.brute_force import connected_components, top_k_per_query

NO_EXTRAS = pa.table({"id": np.empty(0, int)})


def _make_postings(vectors: np.ndarray, held: np.ndarray) -> pa.Table:
    return pa.table([*np.nonzero(held), vectors[held]], ["id", "term", "weight"])


def _run_search(
    search_fn, table: pa.Table, *search_args, members=NO_EXTRAS, extras=NO_EXTRAS
) -> list[tuple]:
    batches = search_fn(
        postings.Shard(table),
        members,
        [(table.slice(0, 0), extras), (table, extras)],
        *search_args,
    )
    return _round_and_sort(
        row
        for query, *columns in batches
        for row in zip(np.full(len(columns[0]), query), *columns)
    )


def _round_and_sort(rows) -> list[tuple]:
    return sorted(tuple(round(float(value), 8) for value in row) for row in rows)


def _expected_pairs(
    vectors: np.ndarray, held: np.ndarray, pair_mask: np.ndarray
) -> list[tuple]:
    return list(
        zip(
            *np.nonzero(pair_mask),
            (vectors @ vectors.T)[pair_mask],
            (held.astype(float) @ held.T)[pair_mask],
        )
    )


@pytest.fixture(params=range(24))
def tile(request, monkeypatch) -> tuple[np.ndarray, np.ndarray, np.random.Generator]:
    """Generate random vectors with duplicates, zeros and negative weights, varying settings to cover all code paths."""
    rng = np.random.default_rng(request.param)
    term_mask = rng.random((90, 30)) < 0.9 / np.arange(1, 31) ** 0.6
    weights = [(1.0,), (1.0, 2.0, 5.0), (-1.0, 0.0, 1.0, 2.0)][request.param % 3]
    vectors = (
        rng.choice(weights, term_mask.shape)
        * term_mask
        * np.arange(1, 31) ** rng.choice([0, 0.5])
    )
    vectors[::7], term_mask[::7] = vectors[0], term_mask[0]
    vectors /= (
        np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
        if request.param % 4
        else 4
    )
    tuning_options = {
        "READS_PER_STEP": [7, 40_000],
        "ORDERED_LIST": [1, 20, 1000],
        "PRODUCTS_PER_TERM": [0, 0, 30],
        "PRODUCTS_PER_SEED_READ": [0, 0, 2],
        "PRODUCTS_PER_QUERY": [0, 250],
    }
    for name, choices in tuning_options.items():
        monkeypatch.setattr(prefixes, name, int(rng.choice(choices)))
    return vectors, term_mask, rng


@pytest.fixture(scope="module")
def plots() -> tuple[np.ndarray, np.ndarray]:
    """Generate unit vectors with 12 low-weight terms shared by all and two high-weight terms per cluster of four."""
    rng = np.random.default_rng(0)
    vectors = np.hstack(
        [np.full((800, 12), 0.1), np.eye(200).repeat(4, axis=0).repeat(2, axis=1)]
    )
    vectors *= rng.uniform(0.9, 1.1, vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), vectors > 0


@contextmanager
def _assert_few_products(held: np.ndarray) -> Iterator[None]:
    """Assert that the enclosed code computes under 1% of the term weight products an exhaustive search would."""
    original_products = prefixes.QueryBucket._products
    product_counts = []

    def count_products(*args):
        for batch in original_products(*args):
            product_counts.append(len(batch[-1]))
            yield batch

    with patch.object(prefixes.QueryBucket, "_products", count_products), patch.object(
        postings.Shard, "queries", None
    ):
        yield
    assert 0 < sum(product_counts) < np.square(held.sum(axis=0)).sum() / 100


def test_threshold_search_matches_brute_force(tile):
    vectors, term_mask, _ = tile
    expected = _expected_pairs(
        vectors, term_mask, np.triu(vectors @ vectors.T >= 0.4999, 1)
    )
    assert _run_search(
        prefixes.above, _make_postings(vectors, term_mask), 0.4999
    ) == _round_and_sort(expected)


def test_threshold_search_prunes_low_weight_terms(plots):
    vectors, term_mask = plots
    with _assert_few_products(term_mask):
        actual = _run_search(prefixes.above, _make_postings(vectors, term_mask), 0.5)
    assert actual == _round_and_sort(
        _expected_pairs(vectors, term_mask, np.triu(vectors @ vectors.T >= 0.5, 1))
    )


def test_connected_components_match_brute_force(tile):
    vectors, term_mask, _ = tile
    edges = [
        edge
        for edge in _run_search(
            prefixes.links, _make_postings(vectors, term_mask), 0.6999
        )
        if edge[0] != edge[1]
    ]
    assert connected_components(edges) == connected_components(
        _round_and_sort(np.argwhere(np.triu(vectors @ vectors.T >= 0.6999, 1)))
    )


def test_edge_search_connects_clusters_and_prunes_low_weight_terms(plots):
    with _assert_few_products(plots[1]):
        edges = [
            edge
            for edge in _run_search(prefixes.links, _make_postings(*plots), 0.5)
            if edge[0] != edge[1]
        ]
    assert connected_components(edges) == connected_components(
        [(node, node - node % 4) for node in range(800) if node % 4]
    )


def test_top_k_matches_brute_force(tile):
    vectors, term_mask, rng = tile
    excluded_mask = rng.random((90, 90)) < rng.random((90, 1)) ** 8
    excluded = pa.table(
        [*np.argwhere(excluded_mask).repeat(2, axis=0).T], ["id", "match_id"]
    )
    candidates = _expected_pairs(
        vectors, term_mask, (vectors @ vectors.T > 1e-12) & ~excluded_mask
    )
    for k, min_shared, skip_self in [
        (1, 1, False),
        (3, 1, True),
        (3, 3, True),
        (100, 1, True),
    ]:
        expected = top_k_per_query(
            [
                row
                for row in candidates
                if row[3] >= min_shared and not (skip_self and row[0] == row[1])
            ],
            k,
        )
        actual = _run_search(
            prefixes.best,
            _make_postings(vectors, term_mask),
            k,
            min_shared,
            skip_self,
            extras=excluded,
        )
        assert actual == _round_and_sort(row[:4] for row in expected)


def test_top_k_prunes_low_weight_terms(plots):
    vectors, term_mask = plots
    with _assert_few_products(term_mask):
        actual = _run_search(
            prefixes.best, _make_postings(vectors, term_mask), 2, 1, True
        )
    expected = top_k_per_query(
        _expected_pairs(vectors, term_mask, vectors @ vectors.T - np.eye(800) > 0.5), 2
    )
    assert actual == _round_and_sort(row[:4] for row in expected)


def test_grouped_top_k_is_exact_without_scoring_all_vectors(tile):
    vectors, term_mask, rng = tile
    query_groups, members = rng.random((2, 90, 4)) < [
        [[0.1, 0.3, 0.5, 0.2]],
        [[0.5, 0.3, 0.02, 0]],
    ]
    pairs = _expected_pairs(vectors, term_mask, vectors @ vectors.T > 1e-12)
    expected = []
    for group in range(4):
        group_pairs = [
            row[:3]
            for row in pairs
            if query_groups[row[0], group] and members[row[1], group]
        ]
        expected += [(*row[:3], group) for row in top_k_per_query(group_pairs, 3)]
    query_groups, members = (
        pa.table([*np.nonzero(mask)], ["id", "group_id"])
        for mask in (query_groups, members)
    )
    with patch.object(postings.Shard, "_all_scores", side_effect=AssertionError):
        actual = _run_search(
            prefixes.best_in_groups,
            _make_postings(vectors, term_mask),
            3,
            members=members,
            extras=query_groups,
        )
    assert actual == _round_and_sort(expected)


def test_prefix_index_build_has_low_peak_memory_overhead():
    rng = np.random.default_rng(0)
    ids = np.arange(40_000).repeat(25)
    terms = rng.integers(1, 40, (40_000, 25)).cumsum(axis=1).ravel()
    table = pa.table([ids, terms, rng.random(len(ids))], ["id", "term", "weight"])
    tracemalloc.start()
    try:
        posting_lists = prefixes.PrefixIndex(postings.Shard(table)).by_reach
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(np.sort(posting_lists.vector), ids)
    assert peak_bytes < 60 * len(ids)
