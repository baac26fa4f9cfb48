"""Near-duplicate embedding detection with randomly rotated one-bit codes (RaBitQ; Gao and Long, SIGMOD 2024).

Each unit vector is randomly rotated and quantised to its sign bits, along with a correction factor: its inner
product with its own code. Another vector's inner product with the code, divided by that factor, is an unbiased
estimate of their cosine similarity with a known variance. Only pairs whose upper confidence bound reaches the
threshold become candidates. These are verified exactly, so there are no false positives.

The leading code bits also partition each label into cells, using more bits for larger labels. Each vector probes
the cells that differ from its own only in the signs of near-zero coordinates, as many as the recall target needs.
Large cells are split into tiles, and each tile emits match counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from reelrank.llm.arrays import list_array, parent_indices
from reelrank.llm.clusters import (
    find_components,
    find_component_roots,
    with_component_id,
)
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

MAX_CELL_BITS = 32
VECTORS_PER_CHUNK = 1024

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_VECTOR_SPACE_KEYS, "cell"]


@dataclass(frozen=True)
class QuantizationSettings:
    """Settings that trade search cost against recall.

    ``recall`` is the probability that a pair exactly at the threshold is compared in some cell; it is higher for
    more similar pairs. ``deviations`` is the width of the confidence bound in standard deviations of the estimate.
    ``cell_size`` is the target number of vectors per cell and per side of a tile.
    """

    recall: float = 0.99
    deviations: float = 5.0
    cell_size: int = 2048
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    settings: QuantizationSettings = QuantizationSettings(),
) -> DataFrame:
    """Match ``embedding`` vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    For each input row, return ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the lowest
    id in its connected component) and ``kept`` (whether that is its own id). A vector has no matches if its label
    or id is null, or if it is null, empty or zero or contains a null or non-finite value. Vectors of different
    lengths never match. Duplicate rows count as one vector. Other columns are ignored.
    """
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    valid = rows.dropna().filter(_is_finite_nonzero(col("embedding")))
    dedup_aggs = F.min("vec_id").alias("first_id"), count_distinct("vec_id").alias(
        "n_copies"
    )
    distinct = materialize(valid.groupBy("label", "embedding").agg(*dedup_aggs))

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, quantizer, threshold, settings.deviations)

    quantizer = Quantizer(settings.seed)
    tiles = _group_into_tiles(
        materialize(_encode(distinct, quantizer, threshold, settings)),
        settings.cell_size,
    )
    matches = materialize(
        tiles.applyInArrow(compare, "first_id bigint, n_found bigint, root bigint")
    )

    degrees = matches.groupBy("first_id").agg(F.sum("n_found").alias("n_found"))
    linked = distinct.join(degrees, "first_id", "left").filter(
        "n_found > 0 OR n_copies > 1"
    )
    linked = with_component_id(
        linked, "first_id", find_components(matches.select("first_id", "root"))
    )
    n_links = coalesce("n_found", lit(0)) + col("n_copies") - 1
    members = lookup_join(valid, linked, ["label", "embedding"]).select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(members.distinct(), "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


class Quantizer:
    """One-bit quantiser with a random rotation per vector length, which every task derives from the same seed."""

    def __init__(self, seed: int):
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Randomly rotate unit vectors into a space whose dimension is a multiple of 64."""
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._rotations:
            noise = np.random.default_rng(self._seed).standard_normal(
                (64 * math.ceil(dimensions / 64), dimensions)
            )
            q, r = np.linalg.qr(noise)
            self._rotations[dimensions] = (q * np.sign(np.diag(r))).T
        return (unit_vectors @ self._rotations[dimensions]).astype(np.float32)

    @staticmethod
    def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction factor of each rotated vector."""
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(rotated.shape[1])

    @staticmethod
    def estimate(
        rotated: np.ndarray, codes: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine similarity estimates between each rotated vector and each encoded vector."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return rotated @ (signs / (factors[:, None] * math.sqrt(signs.shape[1]))).T

    @staticmethod
    def spread(factors: np.ndarray, n_bits: int, cosine: float) -> np.ndarray:
        """Return each code's standard error at the given true cosine; it is smaller for higher cosines."""
        return (
            np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (n_bits - 1))
            / factors
        )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def estimate_probe_radii(
    threshold: float, recall: float, n_trials: int = 20_000
) -> np.ndarray:
    """Estimate, for each number of cell bits, the probe radius that achieves ``recall`` for pairs at the threshold.

    A pair is found if either vector probes the other's cell. The distance to a cell is the sum of the squared
    coordinates that would have to change sign. After a random rotation the coordinates are approximately normal
    regardless of the data, so the radius can be estimated by simulation.
    """
    first, noise = np.random.default_rng(0).standard_normal(
        (2, n_trials, MAX_CELL_BITS)
    )
    second = threshold * first + math.sqrt(1 - threshold**2) * noise
    distances = [
        np.cumsum(coords**2 * (first * second < 0), axis=1)
        for coords in (first, second)
    ]
    return np.concatenate([[0], np.quantile(np.minimum(*distances), recall, axis=0)])


def _find_probe_cells(leading_coords: np.ndarray, radius: float) -> pa.ListArray:
    """Return the cells within ``radius`` of each vector, starting with its own cell."""
    rows = np.arange(len(leading_coords))
    distances = np.zeros(len(leading_coords))
    cells = (leading_coords > 0) @ (1 << np.arange(leading_coords.shape[1]))
    for bit, flip_costs in enumerate(leading_coords.T**2):
        new_distances = distances + flip_costs[rows]
        in_radius = new_distances <= radius
        cells = np.concatenate([cells, cells[in_radius] ^ (1 << bit)])
        rows = np.concatenate([rows, rows[in_radius]])
        distances = np.concatenate([distances, new_distances[in_radius]])
    return list_array(cells[np.argsort(rows, kind="stable")], np.bincount(rows))


def _encode(
    vectors: DataFrame,
    quantizer: Quantizer,
    threshold: float,
    settings: QuantizationSettings,
) -> DataFrame:
    """Add each vector's ``code``, ``factor`` and ``cells``."""
    radii = estimate_probe_radii(threshold, settings.recall)
    sized = vectors.withColumn("dimensions", size("embedding"))
    bits = least(
        greatest(floor(log2(count("*") / settings.cell_size)), lit(0)),
        lit(MAX_CELL_BITS),
    )
    sized = lookup_join(
        sized,
        sized.groupBy(*_VECTOR_SPACE_KEYS).agg(bits.alias("bits")),
        _VECTOR_SPACE_KEYS,
    )

    def encode_chunk(chunk: pa.RecordBatch, n_bits: int) -> pa.RecordBatch:
        rotated = quantizer.rotate(_to_unit_vectors(chunk["embedding"]))
        codes, factors = quantizer.encode(rotated)
        cells = _find_probe_cells(
            rotated[:, :n_bits] * math.sqrt(rotated.shape[1]), radii[n_bits]
        )
        new_columns = {
            "code": pa.array(map(bytes, codes), pa.binary()),
            "factor": factors,
            "cells": cells,
        }
        return pa.record_batch(
            dict(zip(chunk.column_names, chunk.columns)) | new_columns
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = np.column_stack([batch["dimensions"], batch["bits"]])
            for key in np.unique(group_keys, axis=0):
                group = batch.filter((group_keys == key).all(axis=1))
                for start in range(0, len(group), VECTORS_PER_CHUNK):
                    yield encode_chunk(group.slice(start, VECTORS_PER_CHUNK), key[1])

    schema = f"{sized.schema.toNullable().toDDL()}, code binary, factor float, cells array<bigint>"
    return sized.mapInArrow(encode_batches, schema)


def _group_into_tiles(encoded: DataFrame, tile_size: int) -> GroupedData:
    """Group vectors so that each query probing a cell shares exactly one tile with each vector indexed in it."""
    probes = encoded.select("*", posexplode("cells").alias("place", "cell"))
    grid_shapes = probes.groupBy(*_CELL_KEYS).agg(
        ceil(count("*") / tile_size).alias("n_rows"),
        ceil(count_if(col("place") == 0) / tile_size).alias("n_columns"),
    )
    probes = lookup_join(
        probes, grid_shapes.filter("n_columns > 0"), _CELL_KEYS
    ).withColumn("home", col("cells")[0])

    def assign_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str, *extra_columns: str
    ) -> DataFrame:
        bucket = pmod(xxhash64("first_id"), col(f"n_{hash_axis}s")).alias(hash_axis)
        replicas = explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1)).alias(
            replica_axis
        )
        return df.select(
            *_CELL_KEYS,
            bucket,
            replicas,
            "first_id",
            "n_copies",
            "embedding",
            "home",
            *extra_columns,
        )

    indexed = assign_tiles(
        probes.filter("place = 0"), "column", "row", "code", "factor", "cells"
    )
    combined = indexed.unionByName(
        assign_tiles(probes, "row", "column"), allowMissingColumns=True
    )
    return combined.groupBy(*_CELL_KEYS, "row", "column")


def _compare_tile(
    tile: pa.Table, quantizer: Quantizer, threshold: float, deviations: float
) -> pa.Table:
    """Return each matched vector with its match count and the lowest id in its component, both within this tile."""
    is_indexed = tile["code"].is_valid()
    queries = tile.filter(pc.invert(is_indexed))
    indexed = tile.filter(is_indexed)
    rows = columns = np.empty(0, np.int64)
    if len(queries) and len(indexed):
        query_vectors = _to_unit_vectors(queries["embedding"])
        codes = np.frombuffer(b"".join(indexed["code"].to_pylist()), np.uint8).reshape(
            len(indexed), -1
        )
        factors = indexed["factor"].to_numpy()
        margins = (
            deviations * quantizer.spread(factors, 8 * codes.shape[1], threshold) + 1e-5
        )
        is_candidate = (
            quantizer.estimate(quantizer.rotate(query_vectors), codes, factors)
            >= threshold - margins
        )
        is_candidate &= _tile_ownership_mask(queries, indexed)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        cosines = (
            query_vectors[rows] @ _to_unit_vectors(indexed["embedding"])[columns].T
        )
        matches = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= threshold)
        )
        rows = rows[matches[0]]
        columns = columns[matches[1]]

    combined = pa.concat_tables([queries, indexed])
    ids, first_rows, inverse = np.unique(
        combined["first_id"].to_numpy(), return_index=True, return_inverse=True
    )
    left = inverse[rows]
    right = inverse[len(queries) + columns]
    weights = combined["n_copies"].to_numpy()[first_rows]
    n_found = np.bincount(left, weights[right], len(ids)) + np.bincount(
        right, weights[left], len(ids)
    )
    roots = ids[find_component_roots(len(ids), left, right)]
    return pa.table(
        {"first_id": ids, "n_found": n_found.astype(np.int64), "root": roots}
    ).filter(n_found > 0)


def _tile_ownership_mask(queries: pa.Table, indexed: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that this tile is responsible for.

    Two vectors that probe each other's cell are paired twice; only the pair whose query has the lower id counts.
    """
    home_cells, query_home_indices = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probe_cells = pc.list_flatten(indexed["cells"]).to_numpy()
    indexed_rows = parent_indices(pc.list_value_length(indexed["cells"]).to_numpy())
    is_query_home = np.isin(probe_cells, home_cells)
    has_reverse_probe = np.zeros((len(home_cells), len(indexed)), bool)
    has_reverse_probe[
        np.searchsorted(home_cells, probe_cells[is_query_home]),
        indexed_rows[is_query_home],
    ] = True
    has_lower_id = (
        queries["first_id"].to_numpy()[:, None] < indexed["first_id"].to_numpy()
    )
    return has_lower_id | ~has_reverse_probe[query_home_indices]
