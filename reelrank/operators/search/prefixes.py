"""Searches of a tile that take a whole bucket of queries at once, and skip most postings of the common terms.

With a vector's terms ordered from the commonest on, a posting's *reach* is the length of the vector up to that term.
If the postings are skipped whose reach times the query's is within some slack, a score misses at most that slack
(Anastasiu and Karypis, L2AP, ICDE 2014). So only the matches that come within the slack of a query's floor are
scored on their whole vectors, and none is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelrank.operators.search import postings
from reelrank.operators.search.kernels import (
    SCORE_SCALE,
    SMALLEST_POSITIVE,
    TIE_MARGIN,
    ScoredPairs,
    search_sorted,
    spans,
    start_offsets,
)
from reelrank.operators.search.postings import Buckets, Shard

# Tasks receive this module with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The size of one step, which keeps the temporary arrays in the processor's cache.
READS_PER_STEP = 40_000
# Lists of this length are ordered by so many levels of reach. Shorter ones are always read whole.
ORDERED_LIST = 32
LEVELS = 64
# The share of its floor that a query leaves as slack.
SLACK = 0.5
# A floor comes from so many seeds per place on a list, found with this share of the best possible score as slack.
SEEDS_PER_PLACE = 2
SEED_SLACK = 0.125
# Skipping pays for a query with so many products per term, and so many for each that its seeds need.
PRODUCTS_PER_TERM = 100
PRODUCTS_PER_SEED_READ = 6
# Any other query is faster when it is searched on its own, once it has more products than this.
PRODUCTS_PER_QUERY = 8000


class Matches(NamedTuple):
    """Scored pairs of places in a bucket and in a shard, with their numbers of shared terms."""

    query: np.ndarray = np.empty(0, int)
    match: np.ndarray = np.empty(0, int)
    score: np.ndarray = np.empty(0)
    shared: np.ndarray = np.empty(0, int)

    @classmethod
    def of(cls, steps: Iterable[Matches]) -> Matches:
        return cls(*map(np.concatenate, zip(cls(), *steps)))

    def take(self, rows: np.ndarray | slice) -> Matches:
        return Matches(*(column[rows] for column in self))

    def best(self, k: int) -> Matches:
        """Each query's ``k`` best. The queries must ascend."""
        crowded = np.flatnonzero(np.bincount(self.query)[self.query] > k)
        query, match, score, _ = self.take(crowded)
        order = np.lexsort((match, -np.rint(score * SCORE_SCALE), query))
        return self.take(
            np.delete(
                np.arange(len(self.query)), crowded[order[k:][query[k:] == query[:-k]]]
            )
        )


class _PostingsByPrefixNorm:
    """A shard's lists with the postings of the highest reach first."""

    def __init__(self, shard: Shard):
        n_holders = np.diff(shard.bounds)
        commonest = np.argsort(-n_holders)
        self.rarity = np.argsort(commonest)
        self.longest = max(reach.max() for *_, reach in self._commonest_first(shard))

        # A key holds a posting's term, its level from the top and its row, so that one sort in place orders them.
        size, filled = len(shard.weight), 0
        keys = np.empty(size, int)
        owner = np.empty(size, np.int32)
        for vectors, rows, reach in self._commonest_first(shard):
            depth = LEVELS - np.ceil(reach / self.longest * LEVELS).astype(int)
            keys[filled : filled + len(rows)] = (
                shard.own_terms[rows].astype(int) * (LEVELS + 1) + depth
            ) * size + rows
            owner[rows], filled = vectors, filled + len(rows)
        keys.sort()
        ordered = commonest[: np.count_nonzero(n_holders >= ORDERED_LIST), None]
        ends = keys.searchsorted(
            (ordered * (LEVELS + 1) + np.arange(LEVELS, -1, -1)) * size
        )
        self.above_level = ends - shard.bounds[ordered]
        keys %= size
        self.weight = shard.own_weights[keys]
        keys[:] = owner[keys]
        self.vector = keys

    def _commonest_first(self, shard: Shard) -> Iterator[tuple[np.ndarray, ...]]:
        """For a few vectors at a time, each posting's vector, its row among their own postings and its reach."""
        for step in _steps(shard.sizes):
            sizes = shard.sizes[step]
            vectors = step.repeat(sizes)
            rows = spans(shard.firsts[step], sizes)
            rows = rows[
                np.argsort(
                    vectors * len(self.rarity) + self.rarity[shard.own_terms[rows]]
                )
            ]
            yield vectors, rows, _prefix_norm_bounds(shard.own_weights[rows], sizes)


class PrefixIndex:
    """A shard with the working space that its buckets share."""

    def __init__(self, shard: Shard):
        self.shard = shard
        self.slots = np.zeros(len(shard.bounds), np.int32)
        self.turns = np.zeros(len(shard.ids), int)
        self.sums = np.zeros(len(shard.ids))

    @cached_property
    def by_reach(self) -> _PostingsByPrefixNorm:
        return _PostingsByPrefixNorm(self.shard)


class QueryBucket:
    """The queries of one bucket that share a term with a shard, addressed by their place in ``ids``."""

    def __init__(self, index: PrefixIndex, queries: pa.Table):
        self._index, self._shard = index, index.shard
        ids, self._term, self._weight = (
            column.to_numpy() for column in self._shard.numbered(queries).columns
        )
        self.ids, self.sizes = np.unique(ids, return_counts=True)
        self._bounds, self._starts = (
            np.append(0, np.cumsum(self.sizes)),
            self._shard.bounds[self._term],
        )
        self._holders = self._shard.bounds[self._term + 1] - self._starts
        self.n_products = self.totals(self._holders)

    def totals(self, reads: np.ndarray) -> np.ndarray:
        """The sum over each query's terms."""
        return np.add.reduceat(reads, self._bounds[:-1])

    def lengths(self) -> np.ndarray:
        """Each query's Euclidean length in the shard's terms."""
        return np.sqrt(self.totals(self._weight * self._weight))

    def reads(self, slack: np.ndarray) -> np.ndarray:
        """For each term of each query, how many postings must be read to miss no more than its slack."""
        lists = self._index.by_reach
        reads = self._holders.copy()
        rows, owner, rarity, reach = self._common
        level = np.minimum(slack[owner] / (reach * lists.longest), 1) * LEVELS
        reads[rows] = lists.above_level[rarity, level.astype(int)]
        return reads

    def sums(
        self,
        chosen: np.ndarray,
        floor: np.ndarray,
        reads: np.ndarray | None = None,
        most: np.ndarray | None = None,
        min_shared: int = 1,
    ) -> Iterator[Matches]:
        """The chosen queries' matches whose sum over ``reads``, by default all postings, reaches a positive floor.

        Given ``most``, a query keeps only so many of the best, and those that tie with them. Shared terms are
        counted only if all postings are read.
        """
        for step, sizes, met, products in self._products(chosen, reads):
            parts, turns = _parts(sizes), np.arange(len(met))
            # A vector's products are summed in one of its turns, and its other turns drop out.
            for part in parts:
                self._index.turns[met[part]] = turns[part]
                self._index.turns.take(met[part], out=turns[part], mode="wrap")
            sums = np.bincount(turns, products)
            least = floor[step]
            shared = (
                np.bincount(turns) if reads is None else np.broadcast_to(1, len(met))
            )
            if min_shared > 1:
                sums *= shared >= min_shared
            if most is not None:
                for place in np.flatnonzero(sizes > most[step]).tolist():
                    last = -most[step[place]]
                    least[place] = max(
                        least[place],
                        np.partition(sums[parts[place]], last)[last] - TIE_MARGIN,
                    )
            kept = (sums >= least.repeat(sizes)).nonzero()[0]
            yield Matches(
                step[sizes.cumsum().searchsorted(kept, "right")],
                met[kept],
                sums[kept],
                shared[kept],
            )

    def scored(
        self, candidates: Iterable[Matches], costly: np.ndarray | None = None
    ) -> Iterator[Matches]:
        """Candidates with the scores and shared terms of their whole vectors.

        Given ``costly``, the queries that would read less in all their lists are marked there and left out.
        """
        shard = self._shard
        slots = self._index.slots
        weights = np.append(0, self._weight)
        numbers = np.arange(1, len(weights), dtype=np.int32)
        for found in _coalesce_matches(candidates):
            queries, firsts, counts = np.unique(
                found.query, return_index=True, return_counts=True
            )
            costs = np.add.reduceat(shard.sizes[found.match], firsts)
            if costly is not None:
                costly[queries] = costs > self.n_products[queries]
                costs[costly[queries]] = 0
            for step in _steps(costs):
                query, match, *_ = found.take(spans(firsts[step], counts[step]))
                sizes = shard.sizes[match]
                rows = spans(shard.firsts[match], sizes)
                terms = shard.own_terms.take(rows).astype(int)
                slot = np.empty(len(rows), np.int32)
                for place, part in zip(queries[step].tolist(), _parts(costs[step])):
                    own = self._own[place]
                    slots[self._term[own]] = numbers[own]
                    slots.take(terms[part], out=slot[part], mode="wrap")
                    slots[self._term[own]] = 0
                hits = (slot > 0).nonzero()[0]
                pair = sizes.cumsum().searchsorted(hits, "right")
                scores = np.bincount(
                    pair,
                    shard.own_weights[rows[hits]] * weights[slot[hits]],
                    len(match),
                )
                yield Matches(
                    query, match, scores, np.bincount(pair, minlength=len(match))
                )

    def scores_at(self, counts: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """The scores of given matches, of which each query in turn has its ``counts``."""
        scores = np.empty(len(matches))
        sums = self._index.sums
        wanted = iter(_parts(counts[counts > 0]))
        for _, sizes, met, products in self._products(counts > 0, None):
            for part, own in zip(_parts(sizes), wanted):
                np.add.at(sums, met[part], products[part])
                scores[own] = sums[matches[own]]
                sums[met[part]] = 0
        return scores

    def _products(
        self, chosen: np.ndarray, reads: np.ndarray | None
    ) -> Iterator[tuple]:
        """Steps of queries with their numbers of products, and the vector and the value of each product."""
        lists, reads = (
            (self._shard, self._holders)
            if reads is None
            else (self._index.by_reach, reads)
        )
        totals = self.totals(reads) * chosen
        for step in _steps(totals):
            own = spans(self._bounds[step], self.sizes[step])
            rows = spans(self._starts[own], reads[own])
            products = lists.weight.take(rows)
            products *= self._weight[own].repeat(reads[own])
            yield step, totals[step], lists.vector.take(rows), products

    @cached_property
    def _own(self) -> list[slice]:
        return _parts(self.sizes)

    @cached_property
    def _common(self) -> tuple[np.ndarray, ...]:
        """The postings of terms with an ordered list, and the query, the term's rarity and the reach of each."""
        rows = np.flatnonzero(self._holders >= ORDERED_LIST)
        owner = np.arange(len(self.ids)).repeat(self.sizes)[rows]
        rarity = self._index.by_reach.rarity[self._term[rows]]
        order = np.argsort(owner * len(self._shard.bounds) + rarity)
        return (
            rows[order],
            owner,
            rarity[order],
            _prefix_norm_bounds(self._weight[rows[order]], np.bincount(owner)),
        )


def above(shard: Shard, _: pa.Table, buckets: Buckets, least: float) -> Iterator[tuple]:
    """Each query's matches of a higher id that score at least so much, with their scores and shared terms."""
    for query_ids, found in _iter_matches_above(shard, buckets, least):
        found = found.take(query_ids[found.query] < shard.ids[found.match])
        yield query_ids[found.query], shard.ids[found.match], found.score, found.shared


def links(shard: Shard, _: pa.Table, buckets: Buckets, least: float) -> Iterator[tuple]:
    """For each query, one id out of every set of its matches that earlier queries have connected."""
    root = np.arange(len(shard.ids))
    for query_ids, found in _iter_matches_above(shard, buckets, least):
        queries, sizes = np.unique(found.query, return_counts=True)
        for query, part in zip(queries, _parts(sizes)):
            matches = found.match[part]
            while not np.array_equal(roots := root[matches], root[roots]):
                root[matches] = root[roots] = root[root[roots]]
            roots = np.unique(roots)
            root[roots] = roots[0]
            yield query_ids[query], shard.ids[roots]


def best(
    shard: Shard,
    _: pa.Table,
    buckets: Buckets,
    k: int,
    min_shared: int,
    skip_self: bool,
) -> Iterator[tuple]:
    """The matches of ``postings.best``, which is left only with the queries whose floor lets them skip too little."""
    index = PrefixIndex(shard)
    for queries, excluded in buckets if k else ():
        bucket = QueryBucket(index, queries)
        size, barred = len(bucket.ids), _excluded_pair_keys(
            bucket.ids, shard.ids, excluded, skip_self
        )
        n_barred = np.bincount(barred // len(shard.ids), minlength=size)
        floor, costly = np.full(size, SMALLEST_POSITIVE), np.zeros(size, bool)

        def listed(found: Matches) -> Matches:
            found = found.take(found.score >= floor[found.query])
            return found.take(
                ~search_sorted(barred, found.query * len(shard.ids) + found.match)[1]
            ).best(k)

        lists = []
        pruned = bucket.n_products > PRODUCTS_PER_TERM * bucket.sizes
        whole = ~pruned | (bucket.n_products <= PRODUCTS_PER_QUERY)
        # Seeds mostly share a single rare term, so they give no floor where a match needs more.
        pruned &= min_shared == 1
        if pruned.any():
            reads = bucket.reads(SEED_SLACK * index.by_reach.longest * bucket.lengths())
            pruned &= bucket.n_products >= PRODUCTS_PER_SEED_READ * bucket.totals(reads)
            seeds = bucket.sums(pruned, floor, reads, SEEDS_PER_PLACE * k + n_barred)
            for found in map(listed, _coalesce_matches(bucket.scored(seeds, costly))):
                seeded, firsts, counts = np.unique(
                    found.query, return_index=True, return_counts=True
                )
                last = np.minimum.reduceat(found.score, firsts) * (counts == k)
                floor[seeded] = np.maximum(SMALLEST_POSITIVE, last - TIE_MARGIN)
            pruned &= floor > SMALLEST_POSITIVE
            hopeful = bucket.sums(
                pruned, (1 - SLACK) * floor, bucket.reads(SLACK * floor)
            )
            lists += map(listed, _coalesce_matches(bucket.scored(hopeful, costly)))
            pruned &= ~costly
        whole &= ~pruned
        lists += map(
            listed,
            _coalesce_matches(
                bucket.sums(whole, floor, None, k + n_barred, min_shared)
            ),
        )
        found = Matches.of(lists)
        yield bucket.ids[found.query], shard.ids[found.match], found.score, found.shared
        if len(rest := bucket.ids[~pruned & ~whole]):
            theirs = (
                table.filter(pc.is_in(table["id"], pa.array(rest)))
                for table in (queries, excluded)
            )
            yield from postings.best(shard, _, [theirs], k, min_shared, skip_self)


def best_in_groups(
    shard: Shard, members: pa.Table, buckets: Buckets, k: int
) -> Iterator[tuple]:
    """Each query's ``k`` best matches per group, with scores and group. The extras of both sides are groups."""
    index, (member, member_group) = PrefixIndex(shard), _group_memberships(
        shard.ids, members.sort_by("group_id")
    )
    for queries, asks in buckets:
        bucket = QueryBucket(index, queries)
        query, groups = _group_memberships(bucket.ids, asks)
        starts = member_group.searchsorted(groups)
        sizes = member_group.searchsorted(groups, "right") - starts
        for step in _steps(np.bincount(query, sizes)):
            asked = np.arange(
                query.searchsorted(step[0]), query.searchsorted(step[-1], "right")
            )
            ask = asked.repeat(sizes[asked])
            match = member[spans(starts[asked], sizes[asked])]
            scores = bucket.scores_at(
                np.bincount(query[ask], minlength=len(bucket.ids)), match
            )
            top = (
                ScoredPairs(ask, match, scores)
                .take(scores >= SMALLEST_POSITIVE)
                .best(k)
            )
            yield bucket.ids[query[top.query]], shard.ids[top.match], top.score, groups[
                top.query
            ]


def _group_memberships(
    ids: np.ndarray, extras: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """The place and the group of each row whose id is among the given ones."""
    places, found = search_sorted(ids, extras["id"].to_numpy())
    return places[found], extras["group_id"].to_numpy()[found]


def best_of_promising(
    shard: Shard, _: pa.Table, buckets: Buckets, k: int, slack: float, candidates: int
) -> Iterator[tuple]:
    """Each query's ``k`` best among the ``candidates`` others with the highest sums that miss at most the slack."""
    index = PrefixIndex(shard)
    for queries, _ in buckets:
        bucket = QueryBucket(index, queries)
        each = np.ones(len(bucket.ids), int)
        promising = bucket.sums(
            each,
            each * SMALLEST_POSITIVE,
            bucket.reads(each * slack),
            each + candidates,
        )
        for found in _coalesce_matches(
            bucket.scored(step.best(candidates + 1) for step in promising)
        ):
            is_other = bucket.ids[found.query] != shard.ids[found.match]
            found = found.take(is_other & (found.score >= SMALLEST_POSITIVE)).best(k)
            yield bucket.ids[found.query], shard.ids[found.match], found.score


def _excluded_pair_keys(
    query_ids: np.ndarray, match_ids: np.ndarray, excluded: pa.Table, skip_self: bool
) -> np.ndarray:
    """The sorted keys, ``query * shard size + match``, of the pairs that must stay off the lists."""
    pairs = [(query_ids, query_ids)] if skip_self else []
    if excluded.num_rows:
        pairs.append([column.to_numpy() for column in excluded.columns])
    keys = [np.empty(0, int)]
    for owners, partners in pairs:
        (query, asked), (match, held) = search_sorted(query_ids, owners), search_sorted(
            match_ids, partners
        )
        keys.append((query * len(match_ids) + match)[asked & held])
    return np.sort(np.concatenate(keys))


def _iter_matches_above(
    shard: Shard, buckets: Buckets, least: float
) -> Iterator[tuple[np.ndarray, Matches]]:
    """Steps of all matches that score at least so much, with the ids of their bucket."""
    index = PrefixIndex(shard)
    for queries, _ in buckets:
        bucket = QueryBucket(index, queries)
        floor = np.full(len(bucket.ids), least)
        costly = np.zeros(len(bucket.ids), bool)
        for found in bucket.scored(
            bucket.sums(~costly, (1 - SLACK) * floor, bucket.reads(SLACK * floor)),
            costly,
        ):
            yield bucket.ids, found.take(found.score >= least)
        for found in bucket.sums(costly, floor):
            yield bucket.ids, found


def _prefix_norm_bounds(weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The length of consecutive vectors up to each of their weights, raised by all that rounding can have lost."""
    squares = np.append(0, np.cumsum(weights * weights))
    lost = (sizes + 2) * np.finfo(float).eps * max(squares[-1], SMALLEST_POSITIVE)
    return np.sqrt(
        squares[1:] - (squares[start_offsets(sizes)] - lost).repeat(sizes)
    ) * (1 + TIE_MARGIN)


def _steps(costs: np.ndarray) -> list[np.ndarray]:
    """The places that cost anything, in runs of about ``READS_PER_STEP``."""
    places = costs.nonzero()[0]
    cuts = np.diff(start_offsets(costs[places]) // READS_PER_STEP).nonzero()[0] + 1
    return np.split(places, cuts) if len(places) else []


def _coalesce_matches(steps: Iterable[Matches]) -> Iterator[Matches]:
    """The same matches in fewer steps."""
    waiting, size = [], 0
    for step in steps:
        waiting.append(step)
        if (size := size + len(step.query)) >= READS_PER_STEP:
            yield Matches.of(waiting)
            waiting, size = [], 0
    yield Matches.of(waiting)


def _parts(sizes: np.ndarray) -> list[slice]:
    return [slice(*ends) for ends in pairwise([0, *sizes.cumsum().tolist()])]
