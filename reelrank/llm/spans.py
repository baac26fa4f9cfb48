"""Removal of byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelrank.llm.arrays import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from reelrank.llm.texts import blocks, to_utf8_buffers

_ADDED_COLUMNS_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the ``spans`` listed in ``removals`` from the UTF-8 bytes of each document.

    ``removals`` must have at most one row per ``doc_id``. Spans may overlap and need not be sorted. The result has
    the other columns of ``removals``, plus ``n_bytes`` (original size), ``n_removed`` (bytes removed), ``spans``
    (merged removed ranges) and ``kept`` (remaining bytes).
    """
    passthrough_fields = [
        field for field in removals.schema.toNullable() if field.name != "spans"
    ]

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch(
                {field.name: block[field.name] for field in passthrough_fields}
                | _remove_block_spans(block)
            )

    return docs.join(removals, "doc_id", "left").mapInArrow(
        apply_removals,
        StructType([*passthrough_fields, *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]),
    )


def _remove_block_spans(block: pa.RecordBatch) -> dict:
    data, offsets = to_utf8_buffers(block["text"])
    sizes = np.diff(offsets)
    flat_spans = block["spans"].flatten()
    doc_indices = parent_indices(block["spans"].value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        np.minimum(bound.to_numpy(), sizes[doc_indices]) + offsets[doc_indices]
        for bound in flat_spans.flatten()
    )
    order = np.lexsort((starts, doc_indices))
    doc_indices, starts, ends = (
        doc_indices[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    doc_indices, starts, ends = (
        doc_indices[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    n_removed = np.bincount(doc_indices, ends - starts, len(block)).astype(np.int64)
    remaining_bytes = np.delete(data, concat_ranges(starts, ends - starts))
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes - n_removed)),
        pa.py_buffer(remaining_bytes),
    ]
    bounds = [
        (bound - offsets[doc_indices]).astype(np.int32) for bound in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        "n_bytes": sizes,
        "n_removed": n_removed,
        "spans": list_array(spans, np.bincount(doc_indices, minlength=len(block))),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(block), buffers).cast(
            pa.binary()
        ),
    }
