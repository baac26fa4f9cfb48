"""Clustering of duplicate pairs using connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least

from reelrank.llm.arrays import rebatch
from reelrank.operators.components import connected_components
from reelrank.sources.scratch import materialize

LINKS_PER_TASK = 10**6


def find_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the lowest id in its component.

    Root nodes have no output row. Edges are range-partitioned into bounded chunks and contracted to star graphs
    within each task, so the distributed algorithm needs few iterations.
    """
    id_columns = pairs.columns
    edges = materialize(
        pairs.select(
            least(*id_columns).alias("low"), greatest(*id_columns).alias("high")
        )
    )
    partitioned_edges = edges.repartitionByRange(
        edges.count() // LINKS_PER_TASK + 1, "low", "high"
    )
    return connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(
        (np.column_stack(batch.columns) for batch in batches), LINKS_PER_TASK
    ):
        ids, indices = np.unique(edges.ravel(), return_inverse=True)
        yield pa.record_batch(
            {
                "node": ids,
                "root": ids[
                    find_component_roots(len(ids), indices[::2], indices[1::2])
                ],
            }
        )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node in ``0 .. size - 1``, return the lowest node in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def with_component_id(rows: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` by left-joining ``roots`` on ``key``. Unmatched rows default to their own id."""
    joined = rows.join(roots.toDF(key, "component_id"), key, "left")
    return joined.withColumn("component_id", coalesce("component_id", key))
