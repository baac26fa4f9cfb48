"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Text is pre-tokenised at boundaries that no piece can span, giving roughly word-sized pretokens. BPE runs once per
distinct pretoken, merging the highest-scoring adjacent pair first, and Arrow maps the result to every occurrence
in the block. The sentencepiece library loads the model and normalises the text. It is also used to validate every
encoded pretoken and a sample of full texts from each block; any mismatch fails the job. No shuffle is required.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from reelrank.llm.arrays import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    slice_by_weight,
)
from reelrank.llm.texts import (
    BLOCK_BYTES,
    select_id_and_text,
    map_texts,
    lazy_per_task,
    to_utf8_buffers,
)

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
CHECK_EVERY = 50
MAX_REMEMBERED_BYTES = 3 * 2**20

# Appending this protobuf field to a serialised model disables its normaliser: no character map,
# no leading space and no whitespace collapsing.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_IDS = pa.list_(pa.int32())


def encode_pieces(
    docs: DataFrame,
    model_path: str | PathLike,
    decode: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full text, without BOS or EOS tokens.

    An empty text gives an empty list. If ``decode`` is set, the ids are also decoded into a ``decoded`` column.
    One text in ``check_every`` is validated in full against the sentencepiece library. The model file only needs
    to exist on the driver.
    """
    model = Path(model_path).read_bytes()
    if decode:
        encode_fn = lazy_per_task(
            lambda: SentencePieceModel(model, check_every).round_trip
        )
        round_trip = map_texts(col("text"), encode_fn, "ids array<int>, decoded string")
        return (
            select_id_and_text(docs)
            .select("doc_id", round_trip.alias("both"))
            .select("doc_id", "both.*")
        )
    encode_fn = lazy_per_task(lambda: SentencePieceModel(model, check_every).encode)
    return select_id_and_text(docs).select(
        "doc_id", map_texts(col("text"), encode_fn, "array<int>").alias("ids")
    )


def decode_pieces(
    encoded: DataFrame, model_path: str | PathLike, check_every: int = CHECK_EVERY
) -> DataFrame:
    """Return each ``doc_id`` with the ``text`` decoded from its ``ids``.

    A null list is treated as empty, null ids are skipped, and out-of-vocabulary ids decode as the unknown piece.
    """
    model = Path(model_path).read_bytes()
    decode_fn = lazy_per_task(lambda: SentencePieceModel(model, check_every).decode)

    def decode_batch(ids: pa.Array) -> pa.Array:
        parts = slice_by_weight(ids.value_lengths().to_numpy() + 1, BLOCK_BYTES)
        return pa.chunked_array(
            [decode_fn(ids[part]) for part in parts], pa.string()
        ).combine_chunks()

    ids = coalesce(array_compact("ids"), array())
    return encoded.select(
        "doc_id", arrow_udf(decode_batch, "string")(ids).alias("text")
    )


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Merge characters into BPE pieces, taking the lowest-cost adjacent pair first and the leftmost on a tie."""
    size = len(text)
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (costs[pair], left, left + 2)
        for left in range(size - 1)
        if (pair := text[left : left + 2]) in costs
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = ends[left]
        if not right or ends[right] != end:
            continue
        ends[left], ends[right], previous[end] = end, 0, left
        if left and (pair := text[previous[left] : end]) in costs:
            heappush(heap, (costs[pair], previous[left], end))
        if end < size and (pair := text[left : ends[end]]) in costs:
            heappush(heap, (costs[pair], left, ends[end]))
    return [text[start:end] for start, end in zip(range(size), ends) if end]


class SentencePieceModel:
    """A per-task SentencePiece tokenizer with a cache of encoded pretokens."""

    def __init__(self, model: bytes, check_every: int = CHECK_EVERY):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._unit_library = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        self._check_every = check_every
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        is_byte = np.array(processor.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError("The model has no byte fallback.")
        self._is_special = np.array(processor.is_control(ids)) | np.array(
            processor.is_unknown(ids)
        )
        normal_ids = np.flatnonzero(~is_byte & ~self._is_special).tolist()
        self._ids = {pieces[id_]: id_ for id_ in normal_ids}
        self._costs = {
            pieces[id_]: -score
            for id_, score in zip(normal_ids, processor.get_score(normal_ids))
        }
        self._byte_ids = processor.piece_to_id(
            [f"<0x{value:02X}>" for value in range(256)]
        )

        surfaces = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for value, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([value])
        strips_leading_space = not processor.decode_pieces([SPACE])
        initial_surfaces = [
            text[strips_leading_space and piece[0] == SPACE :]
            for piece, text in zip(pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

        # Never split between two bytes that are adjacent in some piece, or before a UTF-8 continuation byte.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        self._parts = np.ones((256, 256), bool)
        self._parts[vocab_bytes[:-1], vocab_bytes[1:]] = self._parts[:, 0x80:0xC0] = (
            False
        )
        self._merged: dict[bytes, list[int]] = {}
        self._merged_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        data, offsets = to_utf8_buffers(
            pa.array(
                [self._library.normalize(text) for text in strings], pa.large_string()
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        pretokens = pretokens.dictionary_encode()
        encoded = self._merge(pretokens.dictionary.to_pylist()).take(pretokens.indices)
        ids = list_array(
            encoded.flatten(),
            np.diff(encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
        )
        step = self._check_every
        _require_equal(
            ids[::step],
            pa.array(self._library.encode(strings[::step], num_threads=1), _IDS),
        )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_special)
        sizes = ids.value_lengths().to_numpy()
        flat_ids, offsets = ids.flatten().to_numpy(), sizes_to_offsets(sizes)
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._library.unk_id()
        )

        def decode_with_library(row: int) -> str:
            return (
                self._library.decode(flat_ids[offsets[row] : offsets[row + 1]].tolist())
                if sizes[row]
                else ""
            )

        surface_indices = flat_ids.copy()
        surface_indices[offsets[:-1][sizes > 0]] += vocab_size
        joined = pc.binary_join(
            list_array(self._surfaces.take(surface_indices), sizes), b""
        ).to_pylist()
        texts = [text.decode(errors="replace") for text in joined]
        # Fall back to the library for special ids and invalid UTF-8, which it handles differently.
        invalid_rows = {
            row for row, text in enumerate(texts) if "\N{REPLACEMENT CHARACTER}" in text
        }
        for row in invalid_rows.union(
            parent_indices(sizes)[self._is_special[flat_ids]].tolist()
        ):
            texts[row] = decode_with_library(row)
        sample_rows = range(0, len(texts), self._check_every)
        _require_equal(
            [texts[row] for row in sample_rows],
            [decode_with_library(row) for row in sample_rows],
        )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _merge(self, pretokens: list[bytes]) -> pa.ListArray:
        if self._merged_bytes > MAX_REMEMBERED_BYTES:
            self._merged, self._merged_bytes = {}, 0
        uncached = [pretoken for pretoken in pretokens if pretoken not in self._merged]
        if uncached:
            texts = [pretoken.decode() for pretoken in uncached]
            encoded = [self._ids_of(merge_symbols(text, self._costs)) for text in texts]
            _require_equal(encoded, self._unit_library.encode(texts, num_threads=1))
            self._merged.update(zip(uncached, encoded))
            self._merged_bytes += sum(map(len, uncached))
        return pa.array([self._merged[pretoken] for pretoken in pretokens], _IDS)

    def _ids_of(self, symbols: list[str]) -> list[int]:
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[value] for value in symbol.encode()]
        return ids


def _require_equal(actual, expected) -> None:
    if actual != expected:
        raise ValueError(
            "The sentencepiece library gives another result. Is this a BPE model without custom symbols?"
        )
