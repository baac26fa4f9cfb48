"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value in a sorted array."""
    equals_previous = ~is_run_start(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the first index."""
    window_mins = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        current_width += step
    return window_mins.astype(np.int32)


def sliding_byte_windows(text: bytes, width: int) -> np.ndarray:
    """Return a zero-copy view of all sliding windows of ``width`` bytes, indexed by start offset."""
    return np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight may exceed ``limit`` by less than one item's weight."""
    starts, sizes = find_runs(sizes_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, start + size)
        for start, size in zip(starts.tolist(), sizes.tolist())
    )


def rebatch(chunks: Iterable[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    """Concatenate a stream of small arrays into batches of roughly ``batch_size`` rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= batch_size:
            batch = np.concatenate(buffer)
            buffer = []
            n_rows = 0
            yield batch
    if n_rows:
        yield np.concatenate(buffer)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the others."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> bytes:
    """Serialize records in byte-transposed order (byte stream split), so slowly varying fields compress well."""
    return (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.tobytes()
    )


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize records serialized by :func:`pack`."""
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.copy()
        .reshape(-1)
        .view(dtype)
    )


def pack_by_group(
    records: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct group ids and each group's packed records, preserving order within a group."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    groups, records = groups[order], records.take(order)
    starts, sizes = find_runs(groups)
    packed = [pack(records[start : start + size]) for start, size in zip(starts, sizes)]
    return groups[starts].astype(np.int64), pa.array(packed, pa.binary())


def unpack_all(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack all non-null blobs and concatenate their records."""
    return np.concatenate(
        [
            np.empty(0, dtype),
            *(unpack(blob, dtype) for blob in blobs.drop_null().to_pylist()),
        ]
    )


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
