"""Block-partitioned ALS whose iterations shuffle factor vectors instead of ratings.

Each side's ratings are hash-partitioned into blocks by id once and cached. A half-iteration sends each block one copy
of every vector its ratings reference. Hot ids are not assigned to a block: their normal equations are aggregated in
the opposite side's blocks, where the required vectors are local. Only ratings between two hot ids are salted across all
blocks. As a result, no task holds all ratings for a hot id, and no vectors are shuffled to solve for it.

Blocks are RDDs of NumPy arrays because cached, co-partitioned RDDs can be combined without a shuffle or a sort.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Serialise this module with task closures so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows are processed in chunks to bound the size of temporary arrays.
ROWS_PER_CHUNK = 32_768
OPPOSITE_SIDE = {"user": "movie", "movie": "user"}


class _Workspace:
    """Manages the cached blocks and shuffle files of one computation."""

    def __init__(self, n_blocks: int, hot: dict[str, np.ndarray]):
        self.n_blocks = n_blocks
        self.hot = hot
        self._cached = []

    def cache(self, blocks: RDD) -> RDD:
        """Persist blocks to disk until ``close`` is called."""
        self._cached.append(blocks.persist(StorageLevel.DISK_ONLY))
        return blocks

    def close(self) -> None:
        """Unpersist cached blocks and remove shuffle files without waiting for garbage collection."""
        for blocks in self._cached:
            blocks.unpersist()
        # The lineage of each side's last RDD covers all shuffles. Cleanup stops at RDDs that are still cached.
        for blocks in self._cached[-len(OPPOSITE_SIDE) :]:
            blocks.cleanShuffleDependencies()

    def _dealt(self, rows: DataFrame, side: str) -> RDD:
        partition_fn = partial(_partition_ratings, self.n_blocks, self.hot[side][0])
        chunks = rows.mapInArrow(partition_fn, "block bigint, columns array<binary>")
        return self._shuffle(chunks.rdd.map(tuple))

    def _shuffle(self, keyed_rdd: RDD) -> RDD:
        return keyed_rdd.partitionBy(self.n_blocks)


class RatingBlocks(_Workspace):
    """Ratings partitioned into ``n_blocks`` per side. ``hot`` maps each side's hot ids to their rating counts."""

    def __init__(
        self, ratings: DataFrame, n_blocks: int, hot: dict[str, dict[int, int]]
    ):
        hot_arrays = {
            side: np.array(sorted(hot[side].items()), int).reshape(-1, 2).T.copy()
            for side in OPPOSITE_SIDE
        }
        super().__init__(n_blocks, hot_arrays)
        self.spark = ratings.sparkSession
        self.sides = {}
        side_blocks = {}
        for side, id_cols in {
            "user": ("user_id", "item_id"),
            "movie": ("item_id", "user_id"),
        }.items():
            rows = ratings.selectExpr(
                *(f"bigint({name})" for name in id_cols), "float(rating)"
            )
            is_hot, is_other_hot = (
                _sql_in_predicate(name, self.hot[s][0])
                for name, s in zip(id_cols, (side, OPPOSITE_SIDE[side]))
            )
            rows = rows.where(f"NOT {is_hot} OR {is_other_hot}")
            build_block = partial(
                _build_block,
                n_blocks,
                self.hot[side][0],
                self.hot[OPPOSITE_SIDE[side]][0],
            )
            side_blocks[side] = self.cache(
                self._dealt(rows, side).mapPartitionsWithIndex(build_block, True)
            )
        for side, other_side in OPPOSITE_SIDE.items():
            requests = self._shuffle(
                side_blocks[other_side].flatMap(lambda record: record[1][1])
            )
            self.sides[side] = self.cache(
                side_blocks[side].union(requests).mapPartitions(_add_routes, True)
            )


class BlockFit(_Workspace):
    """Runs the ALS updates for one fit. Multiple fits can share the same rating blocks, including concurrently."""

    def __init__(self, blocks: RatingBlocks, rank: int, reg: float):
        super().__init__(blocks.n_blocks, blocks.hot)
        self._spark = blocks.spark
        self._blocks = blocks.sides
        self._rank = rank
        self._reg = reg

    def start(self, users: DataFrame) -> RDD:
        """Solve for the movie factors, given the ``id`` and initial ``factors`` of every user."""
        users = users.select("id", "factors")
        hot_ids = self.hot["user"][0].tolist()
        hot_users = (
            sorted(users.where(users["id"].isin(hot_ids)).collect()) if hot_ids else []
        )
        hot_vectors = np.array([row.factors for row in hot_users], np.float32).reshape(
            -1, self._rank
        )
        inputs = self._blocks["user"].union(self._dealt(users, "user"))
        return self.solve(
            "movie",
            inputs.mapPartitions(
                partial(_init_factor_block, len(hot_users), self._rank)
            ),
            hot_vectors,
        )

    def solve(
        self,
        side: str,
        other_factors: RDD,
        hot_vectors: np.ndarray | None = None,
        measure: bool = False,
    ) -> RDD:
        """Solve one side's factor blocks given the other's. Set ``measure`` to enable ``squared_error`` on the result."""
        messages = self._shuffle(other_factors.mapPartitionsWithIndex(_send_factors))
        solve = partial(
            _solve_block,
            self._reg,
            len(self.hot[side][0]),
            self.hot[OPPOSITE_SIDE[side]][1],
            hot_vectors,
            measure,
        )
        return self._blocks[side].union(messages).mapPartitions(solve)

    def factors(self, side: str, solved: RDD) -> DataFrame:
        """Convert cached factor blocks to a DataFrame of ``id``, ``n_ratings`` and ``factors``."""
        chunks = solved.flatMap(
            lambda block: _serialize_columns(block.ids, block.counts, block.vectors)
        )
        hot_ids, counts = self.hot[side]
        if len(hot_ids):
            vectors = _solve_normal_equations(
                solved.map(lambda block: block.shares).sum(), counts, self._reg
            )
            chunks = chunks.union(
                self._spark.sparkContext.parallelize(
                    list(_serialize_columns(hot_ids, counts, vectors)), 1
                )
            )
        serialized = self._spark.createDataFrame(
            chunks, "ids binary, counts binary, vectors binary"
        )
        return serialized.mapInArrow(
            partial(_deserialize_factors, self._rank),
            "id bigint, n_ratings bigint, factors array<float>",
        )

    def squared_error(self, side: str, solved: RDD) -> float:
        """Return the total squared error of cached factor blocks and the fixed factors they were solved against."""
        errors, partial_sums = zip(
            *solved.map(lambda block: (block.squared_error, block.shares)).collect()
        )
        vectors = _solve_normal_equations(
            sum(partial_sums), self.hot[side][1], self._reg
        )
        augmented = np.hstack([vectors, -np.ones((len(vectors), 1))])
        return max(
            0.0,
            float(
                sum(errors)
                + np.einsum("hi,hij,hj->", augmented, sum(partial_sums), augmented)
            ),
        )


def _sql_in_predicate(column: str, ids: np.ndarray) -> str:
    return (
        "({} IN ({}))".format(column, ", ".join(f"{value}L" for value in ids))
        if len(ids)
        else "false"
    )


def _packed(values: np.ndarray) -> bytes:
    """Compress an array losslessly with zstd, grouping bytes by significance to improve the compression ratio."""
    byte_planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return values.size.to_bytes(8) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def _unpack_array(packed: bytes, dtype: type) -> np.ndarray:
    values = np.empty(int.from_bytes(packed[:8]), dtype)
    byte_planes = np.frombuffer(
        pa.decompress(memoryview(packed)[8:], values.nbytes, "zstd"), np.uint8
    )
    for offset, plane in enumerate(byte_planes.reshape(values.itemsize, len(values))):
        values.view(np.uint8)[offset :: values.itemsize] = plane
    return values


def _hash_partition(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    """Assign each id to a block using a multiplicative hash."""
    return (
        (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))
        % np.uint64(n_blocks)
    ).astype(int)


def _partition_ratings(
    n_blocks: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each batch into one chunk per block by its first column. Hot ids are salted using the second."""
    for batch in filter(len, batches):
        columns = (
            column.flatten() if pa.types.is_list(column.type) else column
            for column in batch.columns
        )
        columns = [column.to_numpy().reshape(len(batch), -1) for column in columns]
        ids = columns[0].ravel()
        salt = columns[1][:, 0].astype(int) + TaskContext.get().partitionId()
        block_ids = _hash_partition(np.where(np.isin(ids, hot), salt, ids), n_blocks)
        targets, sizes = np.unique(block_ids, return_counts=True)
        chunk_indices = np.split(
            np.argsort(block_ids.astype(np.min_scalar_type(n_blocks)), kind="stable"),
            np.cumsum(sizes)[:-1],
        )
        packed = [
            [_packed(column[indices]) for column in columns]
            for indices in chunk_indices
        ]
        yield pa.record_batch({"block": targets, "columns": packed})


def _build_block(
    n_blocks: int, hot: np.ndarray, other_hot: np.ndarray, number: int, pieces: Iterable
) -> Iterator[tuple]:
    """Build a rating block and list the ids whose factors it requests from each opposite-side block.

    Ratings are grouped by id: hot ids first, then the rest by rating count. ``others`` indexes the received vectors.
    ``of_hot`` is a copy of the ratings with opposite-side hot ids, grouped by those ids and indexing the local vectors.
    """
    buffers = [bytearray(), bytearray(), bytearray()]
    for _, chunk in pieces:
        for buffer, packed, dtype in zip(buffers, chunk, (int, int, np.float32)):
            buffer += _unpack_array(packed, dtype).data
    id_codes, ids = pd.factorize(
        np.concatenate([hot, np.frombuffer(buffers.pop(0), int)])
    )
    id_codes = id_codes[len(hot) :].astype(np.int32)
    counts = np.bincount(id_codes, minlength=len(ids))
    id_order = np.concatenate(
        [
            np.arange(len(hot)),
            len(hot) + np.lexsort((ids[len(hot) :], counts[len(hot) :])),
        ]
    )

    other_codes, other_ids = pd.factorize(
        np.concatenate([other_hot, np.frombuffer(buffers.pop(0), int)])
    )
    source_blocks = _hash_partition(other_ids, n_blocks)
    source_blocks[: len(other_hot)] = -1
    receive_order = np.lexsort((other_ids, source_blocks))
    other_codes = np.argsort(receive_order).astype(np.int32)[
        other_codes[len(other_hot) :]
    ]
    requests = np.split(
        other_ids[receive_order],
        np.searchsorted(source_blocks[receive_order], np.arange(n_blocks)),
    )[1:]

    order = np.argsort(np.argsort(id_order)[id_codes] * len(other_ids) + other_codes)
    ratings = np.frombuffer(buffers.pop(), np.float32)[order]
    block = SimpleNamespace(
        ids=ids[id_order],
        counts=counts[id_order],
        others=other_codes[order],
        ratings=ratings,
    )
    n_hot_ratings = block.counts[: len(hot)].sum()
    row_idx = n_hot_ratings + np.flatnonzero(
        block.others[n_hot_ratings:] < len(other_hot)
    )
    local_idx = np.searchsorted(
        n_hot_ratings + np.cumsum(block.counts[len(hot) :]), row_idx, "right"
    ).astype(np.int32)
    order = np.argsort(block.others[row_idx], kind="stable")
    counts = np.bincount(block.others[row_idx], None, len(other_hot))
    block.of_hot = SimpleNamespace(
        counts=counts, others=local_idx[order], ratings=ratings[row_idx[order]]
    )
    yield None, (
        block,
        [(target, (number, request)) for target, request in enumerate(requests)],
    )


def _split_cached_and_shuffled(rows: Iterable[tuple]) -> tuple[tuple, list]:
    """Split a partition into its cached value (keyed by ``None``) and its shuffled values."""
    values = defaultdict(list)
    for key, value in rows:
        values[key is None].append(value)
    return values[True][0], values[False]


def _add_routes(rows: Iterable[tuple]) -> Iterator[tuple]:
    (block, _), requests = _split_cached_and_shuffled(rows)
    id_index = pd.Index(block.ids)
    yield None, (
        block,
        {
            target: id_index.get_indexer(ids).astype(np.int32)
            for target, ids in requests
        },
    )


def _init_factor_block(
    n_hot: int, rank: int, rows: Iterable[tuple]
) -> Iterator[SimpleNamespace]:
    (block, routes), chunks = _split_cached_and_shuffled(rows)
    id_index = pd.Index(block.ids[n_hot:])
    vectors = np.zeros((len(block.ids) - n_hot, rank), np.float32)
    for packed_ids, packed_vectors in chunks:
        indices = id_index.get_indexer(_unpack_array(packed_ids, int))
        vectors[indices[indices >= 0]] = _unpack_array(
            packed_vectors, np.float32
        ).reshape(-1, rank)[indices >= 0]
    yield _make_factor_block(block, routes, n_hot, vectors, None)


def _make_factor_block(
    block: SimpleNamespace,
    routes: dict,
    n_hot: int,
    vectors: np.ndarray,
    partial_sums: np.ndarray | None,
) -> SimpleNamespace:
    """Build a factor block with its ``vectors``, routing table and partial normal equations for hot ids.

    ``shares`` holds the partial sums for this side, and ``onward`` those for the opposite side's next update.
    """
    ids = block.ids[n_hot:]
    counts = block.counts[n_hot:]
    routes = {target: indices - n_hot for target, indices in routes.items()}
    other_sums = _build_normal_equations(
        block.of_hot, vectors, np.append(0, np.cumsum(block.of_hot.counts))
    )
    return SimpleNamespace(
        ids=ids,
        counts=counts,
        vectors=vectors,
        shares=partial_sums,
        onward=other_sums,
        routes=routes,
    )


def _send_factors(number: int, solved: Iterable[SimpleNamespace]) -> Iterator[tuple]:
    for block in solved:
        for target, indices in block.routes.items():
            forwarded_sums = block.onward if target == number else 0
            yield target, (
                number,
                _packed(block.vectors.take(indices, axis=0)),
                block.shares,
                forwarded_sums,
            )


def _solve_block(
    reg: float,
    n_hot: int,
    other_counts: np.ndarray,
    hot_vectors: np.ndarray | None,
    measure: bool,
    rows: Iterable,
) -> Iterator[SimpleNamespace]:
    (block, routes), messages = _split_cached_and_shuffled(rows)
    _, chunks, other_sums, forwarded_sums = zip(
        *sorted(messages, key=lambda message: message[0])
    )
    if hot_vectors is None:
        hot_vectors = _solve_normal_equations(sum(other_sums), other_counts, reg)
    rank = hot_vectors.shape[1]
    offsets = np.concatenate([[0], np.cumsum(block.counts)])
    fixed_factors = np.concatenate(
        [
            hot_vectors,
            *(_unpack_array(chunk, np.float32).reshape(-1, rank) for chunk in chunks),
        ]
    )
    del messages, chunks

    vectors = [np.empty((0, rank), np.float32)]
    start = n_hot
    while start < len(block.ids):
        count = block.counts[start]
        stop = min(
            n_hot + np.searchsorted(block.counts[n_hot:], count, "right"),
            start + ROWS_PER_CHUNK // count,
        )
        if stop == start:
            vectors.append(
                _solve_normal_equations(
                    _build_normal_equations(
                        block, fixed_factors, offsets[start : start + 2]
                    ),
                    count,
                    reg,
                )
            )
        else:
            augmented = _gather_factors_and_ratings(
                block, fixed_factors, offsets[start], offsets[stop]
            )
            vectors.append(
                _solve_ridge_batch(augmented.reshape(-1, count, rank + 1), reg)
            )
        start += len(vectors[-1])
    partial_sums = _build_normal_equations(
        block, fixed_factors, offsets[: n_hot + 1]
    ) + sum(forwarded_sums)
    solved = _make_factor_block(
        block, routes, n_hot, np.concatenate(vectors), partial_sums
    )
    solved.squared_error = (
        _squared_error(block, fixed_factors, offsets[n_hot:], solved.vectors)
        if measure
        else None
    )
    yield solved


def _squared_error(
    block: SimpleNamespace,
    fixed_factors: np.ndarray,
    offsets: np.ndarray,
    vectors: np.ndarray,
) -> float:
    """Return the sum of squared errors, where consecutive ``offsets`` delimit each vector's ratings."""
    total = 0.0
    for start in range(offsets[0], offsets[-1], ROWS_PER_CHUNK):
        augmented = _gather_factors_and_ratings(
            block, fixed_factors, start, start + ROWS_PER_CHUNK
        )
        local_factors = vectors[
            np.searchsorted(offsets, start + np.arange(len(augmented)), "right") - 1
        ]
        total += np.square(
            np.vecdot(augmented[:, :-1], local_factors) - augmented[:, -1]
        ).sum()
    return total


def _gather_factors_and_ratings(
    block: SimpleNamespace, fixed_factors: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return an augmented matrix with one row per rating: the opposite side's factors followed by the rating."""
    return np.hstack(
        [
            fixed_factors.take(block.others[start:stop], axis=0),
            block.ratings[start:stop, None],
        ],
        dtype=float,
    )


def _build_normal_equations(
    block: SimpleNamespace, fixed_factors: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Accumulate the normal equations for the ratings between each pair of consecutive offsets."""
    sums = np.zeros(
        (len(offsets) - 1, fixed_factors.shape[1] + 1, fixed_factors.shape[1] + 1)
    )
    for total, start, stop in zip(sums, offsets, offsets[1:]):
        for chunk_start in range(start, stop, ROWS_PER_CHUNK):
            chunk = _gather_factors_and_ratings(
                block,
                fixed_factors,
                chunk_start,
                min(chunk_start + ROWS_PER_CHUNK, stop),
            )
            total += chunk.T @ chunk
    return sums


def _solve_ridge_batch(augmented: np.ndarray, reg: float) -> np.ndarray:
    """Solve ridge regressions for ids with the same rating count, using the smaller dual system when count < rank."""
    fixed_factors, (_, count, width) = augmented[:, :, :-1], augmented.shape
    if count >= width - 1:
        return _solve_normal_equations(augmented.mT @ augmented, count, reg)
    dual_coef = np.linalg.solve(
        fixed_factors @ fixed_factors.mT + reg * count * np.eye(count),
        augmented[:, :, -1:],
    )
    return (dual_coef.mT @ fixed_factors)[:, 0].astype(np.float32)


def _solve_normal_equations(
    sums: np.ndarray, counts: np.ndarray | int, reg: float
) -> np.ndarray:
    """Solve regularised normal equations, given as summed outer products of ``[opposite-side factors, rating]`` rows."""
    penalty = reg * np.reshape(counts, (-1, 1, 1)) * np.eye(sums.shape[1] - 1)
    return np.linalg.solve(sums[:, :-1, :-1] + penalty, sums[:, :-1, -1:])[
        :, :, 0
    ].astype(np.float32)


def _serialize_columns(*columns: np.ndarray) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), ROWS_PER_CHUNK):
        yield tuple(
            column[start : start + ROWS_PER_CHUNK].tobytes() for column in columns
        )


def _deserialize_factors(
    rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            ids, counts, values = map(
                np.frombuffer, (cell.as_py() for cell in row), (int, int, np.float32)
            )
            factors = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, rank, dtype=np.int32), values
            )
            yield pa.record_batch({"id": ids, "n_ratings": counts, "factors": factors})
