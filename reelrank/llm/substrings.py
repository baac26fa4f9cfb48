"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

The suffix index finds matching anchors. Their windows are extracted from the texts as segments, grouped by seed
and compared byte for byte. Repeated copies of a segment are resolved map-side. A hot seed has too many segments
for one task, so their windows are shuffled individually as 128-bit digests, which partition evenly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm import arrays
from reelrank.llm.exchange import choose_group_count, sort_within_partitions, store
from reelrank.llm.spans import remove_spans
from reelrank.llm.suffix_index import SuffixIndex
from reelrank.llm.texts import (
    blocks,
    sliding_uint64,
    select_id_and_text,
    total_text_bytes,
    to_utf8_buffers,
)
from reelrank.operators.joins import lookup_join, union_all
from reelrank.sources.scratch import release

SEGMENTS_PER_GROUP = 8_000
MAX_SEGMENTS_PER_SEED = 20_000
MAX_CACHED_SEGMENTS = 150_000
SINGLE_WINDOWS_PER_BATCH = 200_000
WINDOWS_PER_COMPARISON = 50_000

_SEGMENTS_SCHEMA = "group bigint, doc_id bigint, start int, end int, seed bigint, segment binary, singles binary"
_SINGLE_WINDOW_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("digest", "S16")])


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 200, n_batches: int = 4
) -> DataFrame:
    """Remove all duplicate substrings of at least ``min_bytes`` UTF-8 bytes, including first occurrences.

    Matches may overlap or occur within one document, but never cross document boundaries. Duplicate input rows
    count as separate occurrences, and texts shorter than ``min_bytes`` are unchanged. All documents are indexed in
    ``n_batches`` batches; the batch count doesn't affect the result. See :func:`remove_spans` for the output columns.
    """
    docs = select_id_and_text(docs)
    index = SuffixIndex(docs.sparkSession, total_text_bytes(docs), min_bytes)
    batch_id = pmod(xxhash64("doc_id"), lit(n_batches))
    matches = [index.add(docs.where(batch_id == i)) for i in range(n_batches)]
    release(*index.levels.values())
    spans = find_duplicate_spans(docs, union_all(matches), min_bytes)
    removals = store(
        spans.groupBy("doc_id").agg(collect_list(struct("start", "end")).alias("spans"))
    )
    release(*matches)
    return remove_spans(docs, removals)


def find_duplicate_spans(
    docs: DataFrame, matches: DataFrame, min_bytes: int = 200
) -> DataFrame:
    """Return verified duplicate byte ranges, given all matches from a :class:`SuffixIndex`. Ranges may overlap."""
    seed_counts = matches.groupBy("seed").agg(
        count("*").alias("n_segments"), F.sum("n_windows").alias("n_singles")
    )
    hot_seeds = store(seed_counts.where(col("n_segments") > MAX_SEGMENTS_PER_SEED))
    n_single_windows = hot_seeds.agg(F.sum("n_singles")).first()[0] or 0
    n_groups = choose_group_count(
        docs.sparkSession,
        matches.count() + n_single_windows / min_bytes,
        SEGMENTS_PER_GROUP,
    )

    anchor = struct(
        "start", "n_windows", "seed", col("n_singles").isNotNull().alias("is_crowded")
    )
    anchors = lookup_join(matches, hot_seeds, "seed", "left").groupBy("doc_id")
    anchors = anchors.agg(sort_array(collect_set(anchor)).alias("anchors"))

    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _SegmentExtractor(min_bytes, n_groups)
        for rows in chain(
            map(extractor.rows, blocks(batches, 2**18)), [extractor.packed_singles()]
        ):
            if columns := list(zip(*rows)):
                yield pa.record_batch(columns, schema=schema)

    def verify_group(group: pa.Table) -> pa.Table:
        windows = arrays.unpack_all(group["singles"], _SINGLE_WINDOW_DTYPE)
        windows = windows.take(np.argsort(windows["digest"]))
        windows = windows.compress(arrays.duplicate_mask(windows["digest"]))
        spans = pa.table(
            {
                "doc_id": windows["doc_id"],
                "start": windows["start"],
                "end": windows["start"] + min_bytes,
            }
        )
        return pa.concat_tables(
            [
                spans,
                _verify_duplicate_spans(
                    group.filter(group["singles"].is_null()), min_bytes
                ),
            ]
        )

    segments = sort_within_partitions(docs.join(anchors, "doc_id")).mapInArrow(
        extract_segments, _SEGMENTS_SCHEMA
    )
    return segments.groupBy("group").applyInArrow(
        verify_group, "doc_id bigint, start int, end int"
    )


class _SegmentExtractor:
    """Converts one task's anchors into rows keyed by shuffle group.

    Two occurrences of the same bytes are enough to confirm a duplicate downstream. Later occurrences are emitted
    as spans without their content, merged where they overlap.
    """

    def __init__(self, min_bytes: int, n_groups: int):
        self._min_bytes = min_bytes
        self._n_groups = n_groups
        self._seen: Counter[bytes] = Counter()
        self._singles: list[tuple] = []

    def rows(self, block: pa.RecordBatch) -> Iterator[tuple]:
        fields = block["anchors"].flatten().flatten()
        anchors = zip(
            *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
        )
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        counts = block["anchors"].value_lengths().to_pylist()
        for doc_id, text, n_anchors in zip(block["doc_id"].to_pylist(), texts, counts):
            confirmed_spans: list[list[int]] = []
            for start, n_windows, seed, is_hot_seed in islice(anchors, n_anchors):
                segment = text[start : start + n_windows - 1 + self._min_bytes]
                end = start + len(segment)
                if len(segment) < self._min_bytes or self._settle(
                    segment, start, end, confirmed_spans
                ):
                    continue
                if is_hot_seed:
                    self._break_up(doc_id, segment, start, confirmed_spans)
                else:
                    yield seed % self._n_groups, doc_id, start, end, seed, segment, None
            yield from (
                (
                    hash((doc_id, *span)) % self._n_groups,
                    doc_id,
                    *span,
                    None,
                    None,
                    None,
                )
                for span in confirmed_spans
            )
        if len(self._singles) >= SINGLE_WINDOWS_PER_BATCH:
            yield from self.packed_singles()

    def packed_singles(self) -> Iterator[tuple]:
        windows, self._singles = np.array(self._singles, _SINGLE_WINDOW_DTYPE), []
        groups, payloads = arrays.pack_by_group(
            windows, windows["digest"].copy().view("u8")[::2] % self._n_groups
        )
        for group, payload in zip(groups.tolist(), payloads.to_pylist()):
            yield group, None, None, None, None, None, payload

    def _break_up(
        self,
        doc_id: int,
        segment: bytes,
        segment_start: int,
        confirmed_spans: list[list[int]],
    ) -> None:
        for offset in range(len(segment) - self._min_bytes + 1):
            digest = xxhash.xxh3_128_digest(segment[offset : offset + self._min_bytes])
            start = segment_start + offset
            if not self._settle(
                digest, start, start + self._min_bytes, confirmed_spans
            ):
                self._singles.append((doc_id, start, digest))

    def _settle(
        self, content: bytes, start: int, end: int, confirmed_spans: list[list[int]]
    ) -> bool:
        if len(self._seen) > MAX_CACHED_SEGMENTS:
            self._seen.clear()
        if self._seen[content] < 2:
            self._seen[content] += 1
            return False
        if (
            confirmed_spans
            and confirmed_spans[-1][0] <= start <= confirmed_spans[-1][1]
        ):
            confirmed_spans[-1][1] = max(end, confirmed_spans[-1][1])
        else:
            confirmed_spans.append([start, end])
        return True


def _verify_duplicate_spans(group: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of fully duplicated segments, and of each run of duplicate windows in the other segments."""
    spans = group.select(["doc_id", "start", "end"])
    segments = group["segment"].combine_chunks()
    confirmed_spans = spans.filter(segments.is_null())
    spans = spans.filter(segments.is_valid())
    encoded = segments.drop_null().dictionary_encode()
    _, first_rows, n_copies = np.unique(
        encoded.indices.to_numpy(), return_index=True, return_counts=True
    )
    full_matches = spans.filter(n_copies[encoded.indices.to_numpy()] > 1)

    seeds = group["seed"].filter(segments.is_valid()).to_numpy()[first_rows]
    needs_check = np.isin(seeds, seeds[n_copies == 1])
    data, offsets = to_utf8_buffers(encoded.dictionary.filter(needs_check))
    n_windows = np.diff(offsets) - min_bytes + 1
    window_starts = arrays.concat_ranges(offsets[:-1], n_windows)
    segment_indices = arrays.parent_indices(n_windows)
    is_duplicate = (
        _duplicate_window_mask(data.tobytes(), window_starts, min_bytes)
        & (n_copies[needs_check] == 1)[segment_indices]
    )
    run_starts, run_lengths = arrays.find_runs(segment_indices, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    partial_matches = spans.take(first_rows[needs_check][segment_indices[run_starts]])
    starts = (
        partial_matches["start"].to_numpy()
        + window_starts[run_starts]
        - offsets[segment_indices[run_starts]]
    )
    partial_matches = pa.table(
        [partial_matches["doc_id"], starts, starts + run_lengths - 1 + min_bytes],
        schema=spans.schema,
    )
    return pa.concat_tables([confirmed_spans, full_matches, partial_matches])


def _duplicate_window_mask(text: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of duplicate windows, found by sorting on fingerprint and verified by comparing bytes."""
    is_duplicate = np.zeros(len(starts), bool)
    if not len(starts):
        return is_duplicate
    fingerprints = _fingerprint_windows(text, width)[starts]
    windows = arrays.sliding_byte_windows(text, width)
    order = np.argsort(fingerprints)
    candidates = np.flatnonzero(~arrays.is_run_start(fingerprints[order]))
    collisions = set()
    for batch in np.array_split(
        candidates, len(candidates) // WINDOWS_PER_COMPARISON + 1
    ):
        previous, current = order[batch - 1], order[batch]
        is_equal = windows[starts[previous]] == windows[starts[current]]
        is_duplicate[previous[is_equal]] = is_duplicate[current[is_equal]] = True
        collisions.update(fingerprints[current[~is_equal]])
    for collision in collisions:
        _, inverse, counts = np.unique(
            windows[starts[fingerprints == collision]],
            return_inverse=True,
            return_counts=True,
        )
        is_duplicate[fingerprints == collision] = counts[inverse] > 1
    return is_duplicate


def _fingerprint_windows(text: bytes, width: int) -> np.ndarray:
    fingerprints = sliding_uint64(text).copy()
    hashed_width = 8
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = fingerprints[:-step] * arrays.GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += fingerprints[step:]
        fingerprints = combined
        hashed_width = hashed_width + step
    return fingerprints
