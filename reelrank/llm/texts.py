"""Documents as blocks of UTF-8 bytes, and their words and shingles as 64-bit hashes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    sizes_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)

# Tasks work on this much text at a time, which keeps their arrays in the processor's cache.
BLOCK_BYTES = 2**20

_WHITE_SPACE = b" \t\n\v\f\r"
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZE_WHITESPACE = bytes.maketrans(
    _UPPER + _WHITE_SPACE, _LOWER + b" " * len(_WHITE_SPACE)
)
_NORMALIZE_NON_ALPHANUMERIC = bytes.maketrans(
    _UPPER + _NON_ALPHANUMERIC, _LOWER + b" " * len(_NON_ALPHANUMERIC)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """One list of hashes per text, laid end to end."""

    values: np.ndarray
    sizes: np.ndarray

    def lists(self) -> list[np.ndarray]:
        offsets = sizes_to_offsets(self.sizes).tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> Hashes:
        """New lists, given by where they start among the values."""
        return Hashes(self.values[concat_ranges(starts, sizes)], sizes)

    def take(self, chosen: np.ndarray) -> Hashes:
        """The lists that a mask or an array of their numbers picks."""
        return self.cut(sizes_to_offsets(self.sizes)[:-1][chosen], self.sizes[chosen])

    def distinct(self) -> Hashes:
        """Each list sorted and without repeats."""
        ordered = Hashes(self.values.copy(), self.sizes)
        for values in ordered.lists():
            values.sort()
        owners = parent_indices(self.sizes)
        first = is_run_start(owners, ordered.values)
        return Hashes(
            ordered.values[first], np.bincount(owners[first], minlength=len(self.sizes))
        )

    def digests(self) -> pa.Array:
        """Sixteen bytes per list that are equal for lists of the same values, in any order."""
        offsets = sizes_to_offsets(self.sizes)
        halves = [
            np.diff(prefix_sum(values)[offsets])
            for values in (self.values, mix64(self.values))
        ]
        data = pa.py_buffer(np.stack(halves, axis=1).tobytes())
        return pa.Array.from_buffers(pa.binary(16), len(self.sizes), [None, data]).cast(
            pa.binary()
        )

    def to_arrow(self) -> pa.ListArray:
        return list_array(self.values.view(np.int64), self.sizes)


class Words(NamedTuple):
    """The words of a block of texts, with their byte ranges in the ``folded`` texts laid end to end."""

    hashes: Hashes
    starts: np.ndarray
    ends: np.ndarray
    folded: bytes

    def stems(self, n_bytes: int) -> np.ndarray:
        """A hash of each word's first bytes, up to eight, that differs from the hashes of whole words."""
        kept = _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, n_bytes)]
        return mix64(
            mix64(sliding_uint64(self.folded)[self.starts] & kept) + np.uint64(n_bytes)
        )


def prefix_sum(hashes: np.ndarray) -> np.ndarray:
    """The wrapping sum of the hashes before each position, and then that of all."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the text operators read, without nulls."""
    columns = col("doc_id").cast("long").alias("doc_id"), coalesce(
        "text", lit("")
    ).alias("text")
    return docs.where(col("doc_id").isNotNull()).select(*columns)


def total_text_bytes(docs: DataFrame) -> int:
    """The size of all texts, from which the operators work out how finely to split their work."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut texts into blocks of about ``size`` bytes. A text is never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, size)


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into blocks of about ``size`` bytes."""
    return (
        batch[part] for batch in batches for part in block_slices(batch["text"], size)
    )


def map_texts(
    text: Column, function: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """Apply a function to blocks of texts, as a column. Null texts reach it as empty ones."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            function(texts[part]).cast(arrow_type) for part in block_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, result_type)(make_valid_utf8(coalesce(text, lit(""))))


def lazy_per_task(build: Callable[[], Callable]) -> Callable:
    """Stand in for a function that is costly to build or can't be pickled, and build it where it is called."""
    built = []

    def call(*arguments):
        if not built:
            built.append(build())
        return built[0](*arguments)

    return call


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts laid end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position, the number made of the eight bytes from there on; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def tokenize_whitespace(texts: pa.Array) -> Words:
    """The runs between ASCII white space, with A-Z lower-cased. Punctuation stays part of its word."""
    return _words(texts, _NORMALIZE_WHITESPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """The runs between ASCII white space and punctuation, lower-cased in any script."""
    return _words(pc.utf8_lower(texts), _NORMALIZE_NON_ALPHANUMERIC)


def _words(texts: pa.Array, folding: bytes) -> Words:
    data, offsets = to_utf8_buffers(texts)
    folded = data.tobytes().translate(folding)
    inside = np.frombuffer(folded, np.uint8) != ord(" ")
    joined = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[1:], inside[:-1], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(inside > joined[:-1])
    ends = np.flatnonzero(inside > joined[1:]) + 1
    hashes = Hashes(
        hash_ranges(folded, starts, ends - starts),
        np.diff(np.searchsorted(starts, offsets)),
    )
    return Words(hashes, starts, ends, folded)


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each non-empty range of bytes, taken eight bytes at a time."""
    numbers = sliding_uint64(data)
    hashes = (
        mix64(numbers[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) >> 3
        shifts = concat_ranges(1, counts) << 3
        rest = numbers[np.repeat(starts[long], counts) + shifts]
        rest &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long], counts) - shifts, 8)
        ]
        hashes[long] += np.add.reduceat(
            mix64(mix64(rest) + shifts.astype(np.uint64)), sizes_to_offsets(counts)[:-1]
        )
    return hashes


def shingles(words: Hashes, width: int) -> Hashes:
    """Every run of ``width`` words, repeats included. A shorter text is one shingle, an empty one none."""
    firsts = sizes_to_offsets(words.sizes)[:-1]
    sizes = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    rolling = np.zeros(len(words.values), np.uint64)
    for step in range(width):
        complete = firsts[(words.sizes > 0) & (words.sizes <= step)]
        kept = rolling[complete]
        rolling ^= rolling >> 29
        rolling *= GOLDEN_RATIO_64
        rolling += padded[step : step + len(rolling)]
        rolling[complete] = kept
    return Hashes(mix64(rolling[concat_ranges(firsts, sizes)]), sizes)
