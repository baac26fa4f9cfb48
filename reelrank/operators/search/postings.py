"""NumPy routines that score sparse queries against a size-bounded shard of postings inside a Spark task.

Vectors are shuffled in buckets, each holding postings and a search-specific ``extras`` table keyed by ``id``.
Each search takes a shard, its extras and a stream of query buckets, and yields ``(query_id, match_ids, ...)``,
where ``query_id`` is either a scalar or one id per match. Intermediate products are materialized for only a few
queries at a time and never leave the task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from reelrank.operators.search.kernels import (
    SCORE_SCALE,
    SMALLEST_POSITIVE,
    TIE_MARGIN,
    search_sorted,
    spans,
    start_offsets,
)

# Serialize this module with the task closure so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BATCH = 20_000
# Posting lists at least this long are faster to accumulate by slicing than by fancy indexing.
LONG_LIST = 512
# Above this mean length, posting lists are faster to copy by slicing.
COPIED_LIST = 128
# Cell budget for storing the longest posting lists as dense columns.
DENSE_CELLS = 8_000_000
# Maximum number of dense columns. Each uses one bit of a vector's bitmask.
DENSE_COLUMNS = 64
# A term gets a dense column only if it occurs in at least one in this many vectors.
VECTORS_PER_HEAD_HOLDER = 128
# Seeds per top-k result. Seeds are the best rare-term candidates, scored first to set a pruning threshold.
SEEDS_PER_PLACE = 4
# Cost of one product in a pruned search, relative to one product or vector in an exhaustive search.
PRUNING_COST = 16
# Dense cells that cost as much as one product in a pruned search. Dense columns are long if few vectors deduplicate.
CELLS_PER_PRODUCT = 16
# Above this many vectors per product, sorting the products is faster than scoring every vector.
VECTORS_PER_PRODUCT = 64
# Cost of looking up one posting, relative to reading one sequentially from a vector.
READS_PER_LOOKUP = 32

NO_IDS = np.empty(0, int)

Buckets = Iterable[tuple[pa.Table, pa.Table]]


class Shard:
    """An inverted index built from postings grouped by id. Vectors are addressed by their position in ``ids``.

    ``bounds`` delimits each term's posting list in ``vector`` and ``weight``. ``firsts`` and ``sizes`` give each
    vector's offset and length in the forward index, which is stored in ``own_terms`` and ``own_weights``.
    """

    def __init__(self, postings: pa.Table):
        ids = postings["id"].to_numpy()
        offsets = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
        id_order = np.argsort(ids[offsets])
        sizes = np.diff(offsets, append=len(ids))
        self.ids = ids[offsets[id_order]]
        self.firsts = offsets[id_order]
        self.sizes = sizes[id_order]
        del ids
        terms = postings["term"].combine_chunks().dictionary_encode()
        self._terms = pd.Index(terms.dictionary.to_numpy(zero_copy_only=False))
        self.own_terms = terms.indices.to_numpy()
        self.own_weights = postings["weight"].to_numpy()

        self._keys = np.multiply(self.own_terms, len(self.ids), dtype=int)
        self._keys += np.argsort(id_order).repeat(sizes)
        self.weight = self.own_weights[np.argsort(self._keys)]
        self._keys.sort()
        self.vector = self._keys % len(self.ids)
        self.bounds = np.searchsorted(
            self._keys, np.arange(len(self._terms) + 1) * len(self.ids)
        )
        self._scores, self._slots = np.zeros(len(self.ids)), np.zeros(
            len(self._terms), np.int32
        )
        self._turns = np.zeros(len(self.ids), np.int32)

    def numbered(self, postings: pa.Table) -> pa.Table:
        """Encode terms as indices into the shard's vocabulary, dropping postings with unknown terms."""
        terms = postings["term"].combine_chunks().dictionary_encode()
        term_idx = self._terms.get_indexer(
            terms.dictionary.to_numpy(zero_copy_only=False)
        )[terms.indices.to_numpy()]
        return pa.table(
            {"id": postings["id"], "term": term_idx, "weight": postings["weight"]}
        ).filter(term_idx >= 0)

    def queries(self, postings: pa.Table) -> dict[int, list[np.ndarray]]:
        """Map each query id to the indices and weights of its terms that occur in this shard."""
        return _group_by_id(self.numbered(postings))

    def sums(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted superset of a query's matching ids, with scores that are valid only until the next call."""
        starts = self.bounds[terms]
        stops = self.bounds[terms + 1]
        if (stops - starts).sum() * VECTORS_PER_PRODUCT >= len(self.ids):
            return self.ids, self._all_scores(terms, weights)
        rows = spans(starts, stops - starts)
        positions, inverse = np.unique(self.vector[rows], return_inverse=True)
        return self.ids[positions], np.bincount(
            inverse, self.weight[rows] * np.repeat(weights, stops - starts)
        )

    def matches(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_ids: np.ndarray,
        min_shared: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, scores and shared term counts of a query's top ``k`` matches outside ``excluded_ids``."""
        excluded_idx = self.ids.searchsorted(excluded_ids)
        excluded_idx = excluded_idx[
            self.ids.take(excluded_idx, mode="clip") == excluded_ids
        ]
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        is_rare = self._head.columns[terms] < 0
        n_cells = (len(terms) - np.count_nonzero(is_rare)) * len(self._head.lengths)
        pruned_cost = (sizes @ is_rare + n_cells / CELLS_PER_PRODUCT) * PRUNING_COST
        if min_shared > 1 or pruned_cost < sizes.sum() + len(self.ids):
            return self._pruned_matches(terms, weights, k, excluded_idx, min_shared)
        scores = self._all_scores(terms, weights)
        scores[excluded_idx] = 0
        top = _top_k_indices(scores, k)
        return (
            self.ids[top],
            scores[top],
            self.compare(self.ids[top], terms, weights)[1],
        )

    def compare(
        self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's scores and shared term counts for the given ids only."""
        positions = self.ids.searchsorted(ids)
        batch_size = ROWS_PER_BATCH // len(terms) + 1
        if (sizes := self.sizes[positions]).sum() <= READS_PER_LOOKUP * len(
            terms
        ) * len(ids):
            rows = spans(self.firsts[positions], sizes)
            match_idx = np.repeat(np.arange(len(ids)), sizes)
            self._slots[terms] = np.arange(1, len(terms) + 1)
            slots = self._slots[self.own_terms[rows]]
            self._slots[terms] = 0
            products = self.own_weights[rows] * np.append(0, weights)[slots]
            return np.bincount(match_idx, products), np.bincount(
                match_idx[slots > 0], minlength=len(ids)
            )
        scores = np.zeros(len(ids))
        n_shared = np.zeros(len(ids), int)
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        ):
            key_idx, found = search_sorted(
                self._keys, terms[:, None] * len(self.ids) + positions[batch]
            )
            scores[batch], n_shared[batch] = weights @ (
                self.weight[key_idx] * found
            ), found.sum(axis=0)
        return scores, n_shared

    def _all_scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self.bounds[terms]
        stops = self.bounds[terms + 1]
        is_long = stops - starts >= LONG_LIST
        self._scores.fill(0)
        for start, stop, weight in zip(
            *(values[is_long].tolist() for values in (starts, stops, weights))
        ):
            np.add.at(
                self._scores, self.vector[start:stop], self.weight[start:stop] * weight
            )
        sizes = (stops - starts) * ~is_long
        rows = spans(starts, sizes)
        np.add.at(
            self._scores,
            self.vector[rows],
            self.weight[rows] * np.repeat(weights, sizes),
        )
        return self._scores

    def _pruned_matches(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_idx: np.ndarray,
        min_shared: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute ``matches`` with upper-bound pruning instead of scoring every vector.

        Only the posting lists of rare terms are scanned. The contribution of the frequent (head) terms is bounded by
        how many of them a vector shares and by its maximum weight among them, so it is computed only for vectors
        whose upper bound meets the score threshold.
        """
        head = self._head
        columns = head.columns[terms]
        is_rare = columns < 0
        columns = columns[~is_rare]
        head_weights = weights[~is_rare]
        mask = head.bits[columns].sum(dtype=head.bits.dtype)
        head_bounds = _score_upper_bounds(head_weights)
        head_norm = (head_weights @ head_weights) ** 0.5 * (1 + TIE_MARGIN)
        vector_idx, sums = self._products(
            terms[is_rare], weights[is_rare], excluded_idx
        )
        n_negative = np.count_nonzero(sums < 0)

        # Deduplicate by vector: accumulate its products into one of its rows and drop the others.
        self._turns[vector_idx] = row_numbers = np.arange(
            len(vector_idx), dtype=np.int32
        )
        slots = self._turns.take(vector_idx)
        n_shared = np.bitwise_count(head.masks.take(vector_idx) & mask) + np.int32(1)
        duplicates = (slots != row_numbers).nonzero()[0]
        slots = slots[duplicates].astype(int)
        np.add.at(sums, slots, sums[duplicates])
        np.add.at(n_shared, slots, np.int32(1))
        n_shared[duplicates] = 0
        eligible = (n_shared >= max(min_shared, 1)).nonzero()[0]
        positions = vector_idx.take(eligible)
        sums = sums.take(eligible)
        n_shared = n_shared.take(eligible).astype(int)

        threshold = SMALLEST_POSITIVE
        upper_bounds = sums + head_bounds.take(
            n_shared - 1, mode="clip"
        ) * head.peaks.take(positions)
        if (n_seeds := SEEDS_PER_PLACE * k) < len(positions):
            seeds = (
                upper_bounds >= np.partition(upper_bounds, -n_seeds)[-n_seeds]
            ).nonzero()[0][: 2 * n_seeds]
            threshold = _update_score_threshold(
                threshold,
                sums[seeds]
                + head.sums(columns, head_weights, head.kinds[positions[seeds]]),
                k,
            )
        candidates = (upper_bounds >= threshold).nonzero()[0]
        positions = positions[candidates]
        n_shared = n_shared[candidates]
        scores = sums[candidates] + head.sums(
            columns, head_weights, head.kinds[positions]
        )
        threshold = _update_score_threshold(threshold, scores, k)

        if len(columns) >= min_shared and head_norm * head.lengths[-1] >= threshold:
            # A vector can score below its head-term score only if it has a negative product or is excluded.
            head_matches, head_scores = head.reaching(
                columns, head_weights, head_norm, threshold, k + n_negative, min_shared
            )
            unseen = (
                vector_idx.take(self._turns[head_matches], mode="clip") != head_matches
                if len(vector_idx)
                else slice(None)
            )
            positions = np.concatenate([positions, head_matches[unseen]])
            scores = np.concatenate([scores, head_scores[unseen]])
            n_shared = np.concatenate(
                [n_shared, np.bitwise_count(head.masks[head_matches[unseen]] & mask)]
            )
        top = (scores >= threshold).nonzero()[0]
        top = top[np.lexsort((positions[top], -np.rint(scores[top] * SCORE_SCALE)))[:k]]
        return self.ids[positions[top]], scores[top], n_shared[top]

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, excluded_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector position and weight product per posting of ``terms``, plus -inf for ``excluded_idx``."""
        starts = self.bounds[terms]
        stops = self.bounds[terms + 1]
        sizes = stops - starts
        if sizes.sum() > COPIED_LIST * len(terms):
            indexers = list(map(slice, starts.tolist(), stops.tolist()))
        else:
            indexers = [spans(starts, sizes)]
        products = np.concatenate(
            [
                np.full(len(excluded_idx), -np.inf),
                *(self.weight[rows] for rows in indexers),
            ]
        )
        products[len(excluded_idx) :] *= weights.repeat(sizes)
        return (
            np.concatenate([excluded_idx, *(self.vector[rows] for rows in indexers)]),
            products,
        )

    @cached_property
    def _head(self) -> _FrequentTermMatrix:
        return _FrequentTermMatrix(len(self.ids), self.bounds, self.vector, self.weight)


class _FrequentTermMatrix:
    """A dense matrix of a shard's most frequent (head) terms. ``columns`` maps each term to its column, or -1.

    Vectors with identical head-term weights, such as movies with the same genres, form an equivalence class that is
    scored once. ``kinds`` maps vectors to classes, which are numbered by ascending head-term L2 norm (``lengths``).
    For each vector, ``masks`` holds the ``bits`` of its columns and ``peaks`` its maximum absolute weight in them.
    """

    def __init__(
        self, size: int, bounds: np.ndarray, vector_idx: np.ndarray, weight: np.ndarray
    ):
        doc_freqs = np.diff(bounds)
        terms = np.argsort(-doc_freqs)[: min(DENSE_CELLS // size, DENSE_COLUMNS)]
        terms = terms[doc_freqs[terms] * VECTORS_PER_HEAD_HOLDER >= size]
        posting_lists = [
            (vector_idx[start:stop], weight[start:stop])
            for start, stop in zip(bounds[terms], bounds[terms + 1])
        ]
        self.columns = np.full(len(doc_freqs), -1)
        self.columns[terms] = np.arange(len(terms))

        labels = np.zeros(size, int)
        squared_norms = np.zeros(size)
        n_labels = 1
        for positions, weights in posting_lists:
            weight_codes, _ = pd.factorize(weights, use_na_sentinel=False)
            labels[positions] = (
                n_labels
                + pd.factorize(labels[positions] * len(positions) + weight_codes)[0]
            )
            squared_norms[positions] += weights * weights
            n_labels += len(positions)
        _, representatives, labels = np.unique(
            labels, return_index=True, return_inverse=True
        )
        norm_order = np.argsort(squared_norms[representatives])
        self.kinds = np.argsort(norm_order)[labels]
        self.lengths = np.sqrt(squared_norms[representatives[norm_order]])
        self._members, self._sizes = np.argsort(self.kinds, kind="stable"), np.bincount(
            self.kinds
        )
        self._firsts = start_offsets(self._sizes)

        self.bits = np.array(
            [1 << column for column in range(len(terms))],
            np.min_scalar_type(2 ** len(terms) - 1),
        )
        self.masks = np.zeros(size, self.bits.dtype)
        self.peaks = np.zeros(size)
        self._weights = np.zeros((len(terms), len(representatives)))
        for column, (positions, weights) in enumerate(posting_lists):
            self._weights[column, self.kinds[positions]] = weights
            self.masks[positions] |= self.bits[column]
            self.peaks[positions] = np.fmax(self.peaks[positions], np.abs(weights))
        self._kind_masks = self.masks[representatives[norm_order]]

    def sums(
        self, columns: np.ndarray, weights: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return a query's head-term scores for the given equivalence classes."""
        return weights @ self._weights.take(
            columns[:, None] * len(self.lengths) + classes
        )

    def reaching(
        self,
        columns: np.ndarray,
        weights: np.ndarray,
        reach: float,
        threshold: float,
        k: int,
        min_shared: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and scores for a superset of the top ``k`` head-term matches that meet ``threshold``.

        ``reach`` is an upper bound on the L2 norm of the query's head-term weights.
        """
        start = self.lengths.searchsorted(threshold / reach)
        if min_shared > 1:
            mask = self.bits[columns].sum(dtype=self.bits.dtype)
            classes = (
                start
                + (
                    np.bitwise_count(self._kind_masks[start:] & mask) >= min_shared
                ).nonzero()[0]
            )
            scores = self.sums(columns, weights, classes)
        else:
            classes = np.arange(start, len(self.lengths))
            scores = weights @ self._weights[columns, start:]
        top = (scores >= threshold).nonzero()[0]
        top = top[scores[top] >= _update_score_threshold(threshold, scores[top], k)]
        sizes = np.minimum(self._sizes[classes := classes[top]], k)
        return self._members[spans(self._firsts[classes], sizes)], scores[top].repeat(
            sizes
        )


def best(
    shard: Shard,
    _: pa.Table,
    buckets: Buckets,
    k: int,
    min_shared: int,
    skip_self: bool,
) -> Iterator[tuple]:
    """Yield each query's top ``k`` matches with scores and shared term counts. Query extras are the ids to exclude."""
    for postings, extras in buckets if k else ():
        exclusions = _group_by_id(extras)
        for query_id, query in shard.queries(postings).items():
            excluded_ids = np.concatenate(
                [[query_id] if skip_self else NO_IDS, *exclusions.get(query_id, ())]
            )
            yield query_id, *shard.matches(*query, k, excluded_ids, min_shared)


def best_of_candidates(
    shard: Shard, keys: pa.Table, buckets: Buckets, k: int, candidates: int
) -> Iterator[tuple]:
    """Retrieve candidates by search key, rerank them by exact score and yield each query's top ``k``.

    Query extras are the search key postings. Self-matches are excluded.
    """
    key_index = Shard(keys)
    for postings, extras in buckets:
        queries = shard.queries(postings)
        for query_id, query_keys in key_index.queries(extras).items():
            if query_id in queries:
                ids, key_scores = key_index.sums(*query_keys)
                _zero_scores_for_id(key_scores, ids, query_id)
                ids = ids[np.sort(_top_k_indices(key_scores, candidates))]
                scores, _ = shard.compare(ids, *queries[query_id])
                top = _top_k_indices(scores, k)
                yield query_id, ids[top], scores[top]


def pack(key: tuple, postings: pa.Table, extras: pa.Table) -> pa.Table:
    """Serialize a bucket into one compressed row, or an empty table if it has no postings."""
    row = {"bucket": [key[0].as_py()]}
    # The fastest zstd level can miss runs of repeated ids, which matters when the terms are small deltas.
    codec = pa.Codec("zstd", 3 if postings["term"].type == pa.int64() else 1)
    for name, table in {
        "postings": _delta_encode(postings),
        "extras": extras.sort_by("id"),
    }.items():
        table = table.drop_columns("bucket")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=codec)
        ) as stream:
            stream.write_table(table)
        row[name] = [sink.getvalue().to_pybytes()]
    return pa.table(row).slice(0, min(postings.num_rows, 1))


def search_tile(
    search: Callable, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a search over a tile's serialized rows. Shard rows must precede query rows."""
    rows = (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
    shard_buckets = []
    while (row := next(rows, None)) and not row["is_query"]:
        shard_buckets.append(_unpack(row))
    if not shard_buckets or not row:
        return
    corpus, extras = map(pa.concat_tables, zip(*shard_buckets))
    results = search(Shard(corpus), extras, map(_unpack, chain([row], rows)))
    del shard_buckets, corpus
    # Arrow's pool retains freed memory, so release it for the search's NumPy arrays to reuse.
    pa.default_memory_pool().release_unused()

    buffer, n_rows = [], 0
    for query_id, *columns in results:
        if size := len(columns[0]):
            buffer.append([np.full(size, query_id), *columns])
            n_rows += size
        if n_rows >= ROWS_PER_BATCH:
            yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), names)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), names)


def _unpack(row: dict) -> tuple[pa.Table, pa.Table]:
    postings, extras = (
        pa.ipc.open_stream(row[name]).read_all() for name in ("postings", "extras")
    )
    return _delta_decode(postings), extras


def _delta_encode(postings: pa.Table) -> pa.Table:
    """Sort postings by id, then delta-encode and byte-shuffle int64 terms to improve compression."""
    if postings["term"].type != pa.int64():
        return postings.sort_by("id")
    postings = postings.sort_by([("id", "ascending"), ("term", "ascending")])
    byte_planes = (
        np.diff(postings["term"].to_numpy(), prepend=0)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.ravel()
    )
    return postings.drop_columns("term").append_column(
        "term", pa.array(byte_planes.view(np.int64))
    )


def _delta_decode(postings: pa.Table) -> pa.Table:
    if postings["term"].type != pa.int64():
        return postings
    deltas = np.stack(
        postings["term"].to_numpy().view(np.uint8).reshape(8, -1), axis=1
    ).view(np.int64)
    return postings.drop_columns("term").append_column(
        "term", pa.array(deltas.cumsum())
    )


def _group_by_id(table: pa.Table) -> dict[int, list[np.ndarray]]:
    """Map each id to its slices of the remaining columns. The table must be sorted by id."""
    ids, *columns = (column.to_numpy() for column in table.columns)
    ids, starts, sizes = (
        values.tolist()
        for values in np.unique(ids, return_index=True, return_counts=True)
    )
    return {
        key: [column[start : start + size] for column in columns]
        for key, start, size in zip(ids, starts, sizes)
    }


def _zero_scores_for_id(scores: np.ndarray, ids: np.ndarray, key: int) -> None:
    scores[ids.searchsorted(key) : ids.searchsorted(key, "right")] = 0


def _score_upper_bounds(weights: np.ndarray) -> np.ndarray:
    """Return the maximum score contribution of 0, 1, 2, ... query terms, per unit weight in the matched vector."""
    upper_bounds = np.zeros(len(weights) + 1)
    upper_bounds[1:] = np.sort(np.abs(weights))[::-1].cumsum() * (1 + TIE_MARGIN)
    return upper_bounds


def _update_score_threshold(threshold: float, scores: np.ndarray, k: int) -> float:
    """Return ``threshold``, or the ``k``-th highest score minus the tie margin if that is greater."""
    return (
        max(threshold, np.partition(scores, -k)[-k] - TIE_MARGIN)
        if k <= len(scores)
        else threshold
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` positive scores, breaking ties by lowest index."""
    n_stripes = 64 * k
    if 0 < n_stripes <= len(scores):
        # The k-th largest stripe maximum is a lower bound on the k-th best score, so stripes below it can be skipped.
        stripes = scores[: len(scores) // n_stripes * n_stripes].reshape(-1, n_stripes)
        maxima = stripes.max(axis=0)
        threshold = max(SMALLEST_POSITIVE, np.partition(maxima, -k)[-k] - TIE_MARGIN)
        top_stripes = np.flatnonzero(maxima >= threshold)
        row, column = np.nonzero(stripes[:, top_stripes] >= threshold)
        remainder = stripes.size + np.flatnonzero(scores[stripes.size :] >= threshold)
        indices = np.concatenate([row * n_stripes + top_stripes[column], remainder])
    else:
        indices = np.flatnonzero(scores >= SMALLEST_POSITIVE)
    return indices[
        np.argsort(-np.rint(scores[indices] * SCORE_SCALE), kind="stable")[:k]
    ]
