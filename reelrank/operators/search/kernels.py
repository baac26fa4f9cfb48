"""NumPy kernels that multiply one bounded tile of dense vectors inside a Spark task.

Spark assigns vectors to tiles and bounds the tile size. These kernels only score a single
tile, so that a task emits each query's top matches rather than the full cross product.

Vectors are addressed by their index in the tile, in ascending id order, and pairs by the key
``query * corpus size + match``. A query's ``floor`` is a known lower bound on its top-k scores.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores that agree to nine decimals are tied; pruning leaves a margin that keeps such ties.
SCORE_SCALE = 1e9
TIE_MARGIN = 2 / SCORE_SCALE
# Smaller values are treated as floating-point cancellation error.
SMALLEST_POSITIVE = 1e-12

# Chunk sizes, which bound the size of temporary arrays.
QUERIES_PER_STEP = 1024
PRODUCTS_PER_STEP = 200_000
MIN_SCAN_WIDTH = 128

RANKED = pa.schema(
    {
        "query_id": pa.int64(),
        "match_id": pa.int64(),
        "score": pa.float64(),
        "rank": pa.int32(),
    }
)


class ScoredPairs(NamedTuple):
    """Scored pairs as parallel arrays."""

    query: np.ndarray
    match: np.ndarray
    score: np.ndarray

    def take(self, rows: np.ndarray) -> ScoredPairs:
        return ScoredPairs(*(column[rows] for column in self))

    def best(self, k: int) -> ScoredPairs:
        """Return each query's top ``k`` pairs, in rank order."""
        order = np.lexsort((self.match, -np.rint(self.score * SCORE_SCALE), self.query))
        sizes = np.bincount(self.query)
        return self.take(order[spans(start_offsets(sizes), np.minimum(sizes, k))])


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. A plain sort is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in ``sorted_keys`` and a mask of the keys that were found."""
    if not len(sorted_keys):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


def list_positions(
    id_lists: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into the sorted ``ids`` for each list element found in ``ids``."""
    row = np.repeat(
        np.arange(len(id_lists)),
        pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy(),
    )
    indices, found = search_sorted(ids, pc.list_flatten(id_lists).to_numpy())
    return row[found], indices[found]


def pair_keys(
    query_ids: np.ndarray,
    match_ids: np.ndarray,
    query_col: pa.Array,
    match_lists: pa.Array,
) -> np.ndarray:
    """Return sorted keys pairing each id in ``query_col`` with its list of match ids, skipping ids outside the tile."""
    row, match = list_positions(match_lists, match_ids)
    query, found = search_sorted(query_ids, query_col.to_numpy())
    return sorted_distinct((query[row] * len(match_ids) + match)[found[row]])


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix of doubles."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def cosines(vectors: pa.Array, ref_vectors: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of each vector with each reference vector; zero vectors give 0."""
    matrix = to_matrix(vectors)
    norm_products = np.outer(
        np.linalg.norm(matrix, axis=1), np.linalg.norm(ref_vectors, axis=1)
    )
    return np.clip(
        matrix @ ref_vectors.T / np.where(norm_products == 0, 1, norm_products), -1, 1
    )


class DenseTile:
    """Dense vectors, scanned in descending norm order until no remaining vector can reach the top k.

    Early termination is exact because ``x . y <= |x| |y|`` (Teflioudi et al., LEMP, SIGMOD 2015).
    Duplicate vectors are grouped and scored once. A match must share at least
    ``min_shared`` non-zero dimensions with its query.
    """

    def __init__(self, vectors: np.ndarray, min_shared: int = 0):
        self.min_shared = min_shared
        as_bytes = (
            np.ascontiguousarray(vectors)
            .view(f"V{vectors.shape[1] * vectors.itemsize}")
            .ravel()
        )
        _, first_index, group = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        norms = np.linalg.norm(vectors[first_index], axis=1)
        norm_desc_order = np.argsort(-norms)
        self.vectors = vectors[first_index[norm_desc_order]]
        self.norms = norms[norm_desc_order]
        self.group = np.argsort(norm_desc_order)[group]
        self.copies = np.bincount(self.group)
        self.members, self.first_member = np.argsort(
            self.group, kind="stable"
        ), start_offsets(self.copies)

    def contenders(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_keys: np.ndarray,
    ) -> ScoredPairs:
        """Return candidates covering each query's top ``k`` above its minimum score, minus sorted ``excluded_keys``."""
        n_vectors = len(self.group)
        n_groups = len(self.vectors)
        excluded_query, excluded_match = np.divmod(excluded_keys, n_vectors)
        group_keys, n_excluded = np.unique(
            excluded_query * n_groups + self.group[excluded_match], return_counts=True
        )
        fully_excluded = np.divmod(
            group_keys[n_excluded == self.copies[group_keys % n_groups]], n_groups
        )
        query, group, score = self._scan(queries, k, min_scores, fully_excluded)
        candidates = ScoredPairs(query, group, score)

        n_needed = np.minimum(
            self.copies[group],
            k + np.bincount(excluded_query, minlength=len(queries))[query],
        )
        members = self.members[spans(self.first_member[group], n_needed)]
        candidates = candidates.take(
            np.repeat(np.arange(len(n_needed)), n_needed)
        )._replace(match=members)
        return candidates.take(
            ~search_sorted(
                excluded_keys, candidates.query * n_vectors + candidates.match
            )[1]
        )

    def _scan(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray, fully_excluded: tuple
    ) -> tuple:
        """Return each query's top groups as ``(query, group, score)``, skipping its ``fully_excluded`` groups."""
        excluded_query, excluded_group = fully_excluded
        query_norms = np.linalg.norm(queries, axis=1)
        min_scores = np.maximum(min_scores, np.finfo(float).min)
        top_scores = np.full((len(queries), k), -np.inf)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        start = 0
        while start < len(self.norms) and len(
            rows := np.flatnonzero(query_norms * self.norms[start] >= min_scores)
        ):
            stop = start + max(MIN_SCAN_WIDTH, PRODUCTS_PER_STEP // len(rows))
            scores = queries[rows] @ self.vectors[start:stop].T
            chunk_exclusions = np.flatnonzero(
                (excluded_group >= start) & (excluded_group < stop)
            )
            indices, active = search_sorted(rows, excluded_query[chunk_exclusions])
            scores[
                indices[active], excluded_group[chunk_exclusions[active]] - start
            ] = -np.inf
            if self.min_shared:
                n_shared = (
                    np.float32(queries[rows] != 0)
                    @ np.float32(self.vectors[start:stop] != 0).T
                )
                scores[n_shared < self.min_shared] = -np.inf

            improved = scores.max(axis=1) >= min_scores[rows]
            rows, scores = rows[improved], scores[improved]
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -k, axis=1
            )[:, -k:]
            min_scores[rows] = np.maximum(
                min_scores[rows], top_scores[rows, 0] - TIE_MARGIN
            )
            row, column = np.divmod(
                np.flatnonzero(scores >= min_scores[rows, None]), scores.shape[1]
            )
            candidates.append((rows[row], column + start, scores[row, column]))
            start = stop
        query, group, score = map(np.concatenate, zip(*candidates))
        meets_min_score = score >= min_scores[query]
        return query[meets_min_score], group[meets_min_score], score[meets_min_score]


def dense_matches(
    queries: pa.Table, match_ids: np.ndarray, tile: DenseTile, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the tile's top ``k`` matches for rows of ``query_id``, ``vector``, ``floor`` and ``excluded`` ids."""
    for chunk, query_ids, excluded_keys in _iter_query_chunks(queries, match_ids):
        top_pairs = tile.contenders(
            to_matrix(chunk["vector"]), k, chunk["floor"].to_numpy(), excluded_keys
        ).best(k)
        yield _to_ranked_batch(
            query_ids[top_pairs.query], match_ids[top_pairs.match], top_pairs.score
        )


def shortlist_matches(
    queries: pa.Table,
    ref_vectors: np.ndarray,
    shortlists: np.ndarray,
    match_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Rank the sorted shortlist of each query's nearest reference vector. Omit queries with under ``k`` candidates."""
    for chunk, query_ids, excluded_keys in _iter_query_chunks(queries, match_ids):
        match = shortlists[cosines(chunk["vector"], ref_vectors).argmax(axis=1)]
        scores = np.einsum("qd,qmd->qm", to_matrix(chunk["vector"]), vectors[match])
        indices, found = search_sorted(
            (np.arange(len(match))[:, None] * len(match_ids) + match).ravel(),
            excluded_keys,
        )
        scores.flat[indices[found]] = -np.inf
        eligible_queries = np.flatnonzero(np.isfinite(scores).sum(axis=1) >= k)
        query = np.repeat(eligible_queries, k)
        top_indices = np.argsort(
            -np.rint(scores[eligible_queries] * SCORE_SCALE), axis=1, kind="stable"
        )[:, :k].ravel()
        yield _to_ranked_batch(
            query_ids[query],
            match_ids[match[query, top_indices]],
            scores[query, top_indices],
        )


def _iter_query_chunks(queries: pa.Table, match_ids: np.ndarray) -> Iterator[tuple]:
    for start in range(0, queries.num_rows, QUERIES_PER_STEP):
        chunk = queries.slice(start, QUERIES_PER_STEP).sort_by("query_id")
        query_ids = chunk["query_id"].to_numpy()
        yield chunk, query_ids, pair_keys(
            query_ids, match_ids, chunk["query_id"], chunk["excluded"]
        )


def _to_ranked_batch(
    query_ids: np.ndarray, match_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    rank = np.int32(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
    )
    return pa.record_batch(
        [query_ids, match_ids, np.rint(scores * SCORE_SCALE) / SCORE_SCALE, rank],
        schema=RANKED,
    )
