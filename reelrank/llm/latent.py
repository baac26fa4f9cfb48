"""Latent semantic analysis for short passages: TF-IDF, reduced by a distributed randomised SVD.

Passages are sliding windows of words with 50% overlap. Each task multiplies a thin matrix by its passage matrix
and then by the transpose, Spark sums the products, and only that fixed-size sum is factorised on the driver (Halko,
Martinsson and Tropp, SIAM Review 2011). Words are hashed to a fixed number of terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    find_runs,
)
from reelrank.llm.texts import Hashes, blocks, tokenize_alphanumeric
from reelrank.operators.joins import shuffle_partition_count

HALF_PASSAGE_WORDS = 16
PASSAGE_WORDS = 2 * HALF_PASSAGE_WORDS

_ROWS_PER_CHUNK = 256


class Passages:
    """A block's passages as rows of ``terms``, padded with term 0. A text without words has no passages.

    Terms are deduplicated within each half of a passage, so that a heavily repeated word can't dominate its vector.
    """

    def __init__(self, words: Hashes, n_terms: int):
        n_halves = np.maximum(-(-words.sizes // HALF_PASSAGE_WORDS), 2) * (
            words.sizes > 0
        )
        offsets = sizes_to_offsets(n_halves)[:-1]
        n_passages = np.maximum(n_halves - 1, 0)
        halves = np.zeros(n_halves.sum() * HALF_PASSAGE_WORDS, np.uint32)
        halves[concat_ranges(offsets * HALF_PASSAGE_WORDS, words.sizes)] = (
            (words.values >> 32) * (n_terms - 1) >> 32
        ) + 1
        self.halves = np.sort(halves.reshape(-1, HALF_PASSAGE_WORDS))
        self.halves[:, 1:] *= self.halves[:, 1:] != self.halves[:, :-1]
        self.first_halves = concat_ranges(offsets, n_passages)
        self.owners = parent_indices(n_passages)
        self.first_words = (
            self.first_halves - offsets[self.owners]
        ) * HALF_PASSAGE_WORDS
        self.terms = np.hstack(
            [self.halves[self.first_halves], self.halves[self.first_halves + 1]]
        )
        self.terms.sort(axis=1)
        self._is_new = np.ones(self.terms.shape, bool)
        np.not_equal(self.terms[:, 1:], self.terms[:, :-1], out=self._is_new[:, 1:])

    def term_frequencies(self, n_terms: int) -> np.ndarray:
        """Count the passages containing each term. Index 0, the padding term, holds the total passage count."""
        counts = np.bincount((self.terms * self._is_new).ravel(), minlength=n_terms)
        counts[0] = len(self.terms)
        return counts

    def scales(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 normalisation factor of each passage's TF-IDF vector."""
        positions = np.arange(PASSAGE_WORDS, dtype=np.uint8)
        prior_counts = positions - np.maximum.accumulate(
            positions * self._is_new, axis=1
        )
        return (
            np.einsum(
                "ij,ij->i",
                (idf * idf).take(self.terms),
                (2 * prior_counts + 1).astype(np.float32),
            )
            ** -0.5
        )

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the rows of ``term_vectors`` for the terms in each passage."""
        half_sums = _row_sums(term_vectors, self.halves)
        return half_sums[self.first_halves] + half_sums[self.first_halves + 1]

    def add_to_terms(self, vectors: np.ndarray, totals: np.ndarray) -> None:
        """Add each passage's vector to the ``totals`` row of each of its terms; the transpose of :meth:`sums`.

        Each term's vectors are summed by an eight-way tree reduction, so frequent terms need no separate loop.
        """
        partials = np.zeros((len(self.halves) + 1, vectors.shape[1]), np.float32)
        partials[self.first_halves] = vectors
        partials[1:] += partials[:-1]
        order = np.argsort(
            self.halves.ravel().astype(np.min_scalar_type(len(totals) - 1)),
            kind="stable",
        )
        terms = self.halves.ravel()[order]
        rows = order // HALF_PASSAGE_WORDS
        while not is_run_start(terms).all():
            starts, sizes = find_runs(terms)
            n_groups = -(-sizes // 8)
            groups = np.full(n_groups.sum() * 8 + 8, len(partials) - 1)
            groups[concat_ranges(sizes_to_offsets(n_groups)[:-1] * 8, sizes)] = rows
            partials = _row_sums(partials, groups.reshape(-1, 8))
            terms = np.repeat(terms[starts], n_groups)
            is_reduced = np.repeat(n_groups == 1, n_groups)
            totals[terms[is_reduced]] += partials[:-1][is_reduced]
            terms = terms[~is_reduced]
            rows = np.flatnonzero(~is_reduced)
        totals[terms] += partials[rows]


def _row_sums(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``matrix[indices].sum(axis=1)`` in chunks that fit the CPU cache."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROWS_PER_CHUNK):
        first, *rest = indices[start : start + _ROWS_PER_CHUNK].T.astype(np.intp)
        total = matrix.take(
            first, axis=0, out=sums[start : start + _ROWS_PER_CHUNK], mode="clip"
        )
        for column in rest:
            total += matrix.take(column, axis=0)
    return sums


class LatentSpace(NamedTuple):
    """Each term's passage-level IDF, and its IDF-weighted coordinates on the singular vectors."""

    idf: np.ndarray
    loadings: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        vectors = passages.sums(self.loadings)
        vectors *= passages.scales(self.idf)[:, None]
        return vectors


def fit_latent_space(
    corpus: DataFrame, targets: DataFrame, rank: int, n_terms: int, seed: int = 0
) -> LatentSpace:
    """Fit a latent space to all passages in the ``text`` columns of ``corpus`` and ``targets``.

    The targets (the texts to search for) get the same total weight as the corpus; otherwise a large corpus would
    dominate every dimension. The random initial basis is first refined by a power iteration on the targets, which
    replaces an extra pass over the corpus.
    """

    def count_terms(passages: Passages, totals: np.ndarray) -> None:
        totals += passages.term_frequencies(n_terms)

    counts = [
        _sum_over_passages(texts, count_terms, (n_terms,), np.int64)
        for texts in (corpus, targets)
    ]
    idf = (np.log((1 + sum(counts)[0]) / (1 + sum(counts))) + 1).astype(np.float32)
    idf[0] = 0

    def multiply_by_gram(
        texts: DataFrame, n_passages: int, basis: np.ndarray
    ) -> np.ndarray:
        weights = basis * idf[:, None]

        def multiply(passages: Passages, totals: np.ndarray) -> None:
            passages.add_to_terms(
                passages.sums(weights) * passages.scales(idf)[:, None] ** 2, totals
            )

        return _sum_over_passages(texts, multiply, weights.shape, np.float32) * (
            idf[:, None] / max(int(n_passages), 1)
        )

    basis = np.random.default_rng(seed).standard_normal((n_terms, rank), np.float32)
    sketch = multiply_by_gram(targets, counts[1][0], basis)
    # Keep a little of the random basis to fill the dimensions that a small target set does not span.
    basis = _left_singular_vectors(sketch + basis * (0.05 * sketch.std() or 1))
    sketch = multiply_by_gram(corpus, counts[0][0], basis)
    sketch += multiply_by_gram(targets, counts[1][0], basis)
    return LatentSpace(
        idf,
        _left_singular_vectors(sketch @ _inverse_sqrt(basis.T @ sketch)) * idf[:, None],
    )


def _inverse_sqrt(matrix: np.ndarray) -> np.ndarray:
    """Return a square-root factor of a small symmetric matrix's pseudo-inverse, dropping negligible eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max(initial=0)
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _left_singular_vectors(tall_matrix: np.ndarray) -> np.ndarray:
    return tall_matrix @ _inverse_sqrt(tall_matrix.T @ tall_matrix)


def _sum_over_passages(
    texts: DataFrame,
    accumulate: Callable[[Passages, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition's passages into an array with one row per term, then sum the arrays by slice."""
    n_slices = min(2 * shuffle_partition_count(texts.sparkSession), shape[0])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, dtype)
        for block in blocks(batches, 2**22):
            accumulate(
                Passages(tokenize_alphanumeric(block["text"]).hashes, shape[0]), totals
            )
        for slice_id, values in enumerate(np.array_split(totals, n_slices)):
            if values.any():
                yield pa.record_batch({"slice": [slice_id], "sums": [values.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["sums"]):
                sums[slice_id] = sums.get(slice_id, np.float64(0)) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        for slice_id, values in sums.items():
            yield pa.record_batch(
                {"slice": [slice_id], "sums": [values.astype(dtype).tobytes()]}
            )

    schema = "slice bigint, sums binary"
    result = np.zeros(shape, dtype)
    slices = np.array_split(result, n_slices)
    partials = texts.select("text").mapInArrow(compute_partial_sums, schema)
    for slice_id, sums in (
        partials.repartition("slice").mapInArrow(merge_partial_sums, schema).collect()
    ):
        slices[slice_id].flat = np.frombuffer(sums, dtype)
    return result
