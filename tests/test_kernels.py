"""Tests comparing the per-task search kernels with brute force on random tiles."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.operators.search import kernels, postings
from tests.brute_force import dense_scores, top_k_per_query


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    count=st.integers(1, 40),
    step=st.sampled_from([5, 100_000]),
    min_shared=st.sampled_from([0, 1, 2]),
    k=st.sampled_from([1, 5]),
)
def test_dense_tile_matches_brute_force(seed, count, step, min_shared, k):
    rng = np.random.default_rng(seed)
    vectors = rng.choice([-1.0, 0.0, 0.0, 1.0, 2.0], (count, 3))
    excluded = np.flatnonzero(rng.random((count, count)) < rng.random((count, 1)))
    scores = dense_scores(
        dict(enumerate(vectors)),
        dict(enumerate(vectors)),
        {divmod(key, count) for key in excluded},
    )
    candidates = [
        row
        for row in scores
        if np.count_nonzero(vectors[row[0]] * vectors[row[1]]) >= min_shared
    ]

    with patch.multiple(kernels, PRODUCTS_PER_STEP=step, MIN_SCAN_WIDTH=3):
        actual = (
            kernels.DenseTile(vectors, min_shared)
            .contenders(vectors, k, np.full(count, -np.inf), excluded)
            .best(k)
        )
    assert sorted(zip(*actual)) == sorted(
        row[:3] for row in top_k_per_query(candidates, k)
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    count=st.sampled_from([1, 7, 150]),
    long_list=st.sampled_from([1, 30, 1000]),
    per_product=st.sampled_from([0, 64]),
    min_shared=st.sampled_from([1, 2, 3]),
)
def test_sparse_shard_matches_brute_force(
    seed, count, long_list, per_product, min_shared
):
    rng = np.random.default_rng(seed)
    term_mask = rng.random((count, 8)) < rng.random(8) / 2
    term_mask[0, 0] = True
    vectors = rng.choice([-1.0, 0.0, 1.0, 2.0], term_mask.shape) * term_mask
    scores = vectors @ vectors.T
    shared_counts = term_mask.astype(int) @ term_mask.T
    pairs = zip(
        *np.nonzero(
            (scores > 0) & (shared_counts >= min_shared) & ~np.eye(count, dtype=bool)
        )
    )
    expected = top_k_per_query(
        [(*pair, scores[pair], shared_counts[pair]) for pair in pairs], 2
    )

    table = pa.table(
        [*np.nonzero(term_mask), vectors[term_mask]], ["id", "term", "weight"]
    )
    no_exclusions = table.select(["id"]).slice(0, 0)
    overrides = {
        "LONG_LIST": long_list,
        "VECTORS_PER_PRODUCT": per_product,
        "READS_PER_LOOKUP": seed % 3,
    }
    with patch.multiple(postings, DENSE_CELLS=3 * count, **overrides):
        neighbors = list(
            postings.best(
                postings.Shard(table),
                no_exclusions,
                [(table, no_exclusions)],
                2,
                min_shared,
                True,
            )
        )
    actual = [
        (query_id, *match)
        for query_id, *columns in neighbors
        for match in zip(*columns)
    ]
    assert sorted(actual) == sorted(row[:4] for row in expected)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    n_columns=st.sampled_from([0, 2, 5, 12]),
    values=st.sampled_from([(1.0,), (0.25, 0.5, 3.0), (-1.0, 0.0, 1.0, 2.0)]),
    min_shared=st.sampled_from([1, 2]),
    k=st.sampled_from([1, 4]),
)
def test_pruned_top_k_is_exact_without_scoring_all_vectors(
    seed, n_columns, values, min_shared, k
):
    rng = np.random.default_rng(seed)
    term_mask = rng.random((80, 12)) < 0.7 / np.arange(1, 13)
    vectors = rng.choice(values, term_mask.shape) * term_mask
    excluded_mask = rng.random((80, 80)) < rng.random((80, 1))
    scores = vectors @ vectors.T
    shared_counts = term_mask.astype(int) @ term_mask.T
    pairs = zip(
        *np.nonzero((scores > 0) & (shared_counts >= min_shared) & ~excluded_mask)
    )
    expected = top_k_per_query(
        [(*pair, scores[pair], shared_counts[pair]) for pair in pairs], k
    )

    table = pa.table(
        [*np.nonzero(term_mask), vectors[term_mask]], ["id", "term", "weight"]
    )
    excluded = pa.table([*np.nonzero(excluded_mask)], ["id", "match_id"])
    with (
        patch.object(postings.Shard, "_all_scores", side_effect=AssertionError),
        patch.multiple(
            postings, DENSE_CELLS=80 * n_columns, PRUNING_COST=0, COPIED_LIST=seed % 20
        ),
    ):
        neighbors = list(
            postings.best(
                postings.Shard(table),
                excluded,
                [(table, excluded)],
                k,
                min_shared,
                False,
            )
        )
    actual = [
        (query_id, *match)
        for query_id, *columns in neighbors
        for match in zip(*columns)
    ]
    assert sorted(actual) == sorted(row[:4] for row in expected)


def test_shared_genre_does_not_trigger_exhaustive_scoring():
    ids = np.arange(2000)
    genre, director = ids % 2, 2 + ids // 4
    table = pa.table(
        [ids.repeat(2), np.c_[genre, director].ravel(), np.ones(4000)],
        ["id", "term", "weight"],
    )
    no_exclusions = table.select(["id"]).slice(0, 0)
    with patch.object(postings.Shard, "_all_scores", side_effect=AssertionError):
        neighbors = list(
            postings.best(
                postings.Shard(table),
                no_exclusions,
                [(table, no_exclusions)],
                3,
                1,
                True,
            )
        )
    assert [column.tolist() for column in neighbors[1001][1:]] == [
        [1003, 1, 3],
        [2.0, 1.0, 1.0],
        [2, 1, 1],
    ]


def test_pruning_is_skipped_when_frequent_term_weights_all_differ():
    rng = np.random.default_rng(0)
    vectors = rng.random((2000, 12)) * (rng.random((2000, 12)) < 0.3)
    shard = postings.Shard(
        pa.table([*np.nonzero(vectors), vectors[vectors > 0]], ["id", "term", "weight"])
    )
    query = shard.queries(
        pa.table({"id": [0] * 4, "term": range(4), "weight": [1.0] * 4})
    )[0]
    with patch.object(postings.Shard, "_pruned_matches", side_effect=AssertionError):
        ids, *_ = shard.matches(*query, 5, postings.NO_IDS, 1)
    assert ids.tolist() == np.argsort(-vectors[:, :4].sum(axis=1))[:5].tolist()


def test_integer_terms_serialize_compactly_and_round_trip():
    rng = np.random.default_rng(0)
    ids = np.arange(50).repeat(1000)
    terms = np.append(
        rng.choice(10_000_000, len(ids) - 2, replace=False), [-(2**63), 2**63 - 1]
    )
    table = pa.table({"id": ids, "term": terms, "weight": 1.0 + ids, "bucket": 0 * ids})
    (row,) = postings.pack((pa.scalar(0),), table, table.slice(0, 0)).to_pylist()
    unpacked, _ = postings._unpack(row)
    assert unpacked.select(["id", "term", "weight"]).sort_by(
        "term"
    ) == table.drop_columns("bucket").sort_by("term")
    assert len(row["postings"]) < 2.5 * len(ids)
    assert not postings.pack((pa.scalar(0),), table.slice(0, 0), table).num_rows


def test_users_sharing_only_one_popular_movie_are_not_scored():
    user_ids = np.arange(2000)
    movie_ids = np.c_[np.zeros(2000, int), 1 + user_ids // 4].ravel()
    table = pa.table(
        [user_ids.repeat(2), movie_ids, np.tile([1.0, 0.1], 2000)],
        ["id", "term", "weight"],
    )
    no_exclusions = table.select(["id"]).slice(0, 0)
    with patch.object(
        postings._FrequentTermMatrix, "reaching", side_effect=AssertionError
    ):
        neighbors = list(
            postings.best(
                postings.Shard(table),
                no_exclusions,
                [(table, no_exclusions)],
                10,
                2,
                True,
            )
        )
    assert [column.tolist() for column in neighbors[1001][1:]] == [
        [1000, 1002, 1003],
        [1.01] * 3,
        [2] * 3,
    ]
