"""Exact and near-duplicate paragraph removal using MinHash LSH (Broder, 1997).

Each line that meets the minimum length is a paragraph. Its MinHash signature is split into bands, tuned so that
similar paragraphs share at least one with high probability. Paragraphs are joined on band key, and the candidate
pairs are verified by exact Jaccard similarity. The connected components of the verified pairs are the duplicate
clusters, and only the first paragraph of each cluster is kept.

Line matching would miss a passage pasted into the middle of a line, so texts are also split into content-defined
chunks (winnowing; Schleimer et al., SIGMOD 2003), which start at the same words in every copy. Chunks also count
as paragraphs, but have a single band key and only match exact duplicates.

A text that has words but yields no qualifying line or chunk is treated as a single line.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from reelrank.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    make_records,
    sliding_argmin,
)
from reelrank.llm.clusters import find_components, with_component_id
from reelrank.llm.exchange import store, find_duplicate_key_records
from reelrank.llm.jaccard import SetJoin
from reelrank.llm.spans import remove_spans
from reelrank.llm.texts import (
    Hashes,
    blocks,
    select_id_and_text,
    prefix_sum,
    shingles,
    tokenize_whitespace,
    to_utf8_buffers,
)
from reelrank.operators.joins import salted_join

# Larger LSH buckets go to the exact set-similarity join, which avoids enumerating all their pairs.
MAX_PAIRWISE_BUCKET_SIZE = 8
BYTES_PER_BAND_KEY = 20

_BAND_KEY_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("number", "i4")])


@dataclass(frozen=True)
class ParagraphSettings:
    """Settings for paragraph deduplication.

    Paragraphs of at least ``min_words`` words match if the Jaccard similarity of their ``width``-word shingles is
    at least ``percent``. LSH uses at most ``max_hashes`` hashes to detect a pair at that threshold with probability
    ``recall``. An exact repeat of ``passage_words`` words is always detected regardless of line breaks, as is a
    duplicate of a whole document, however short.
    """

    width: int = 5
    percent: int = 80
    min_words: int = 30
    passage_words: int = 50
    recall: float = 0.995
    max_hashes: int = 64


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective ``(bands, rows per band)`` that meets the target recall."""
    for n_rows in range(max_hashes, 0, -1):
        n_bands = (
            1
            if similarity >= 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**n_rows)))
        )
        if n_bands * n_rows <= max_hashes:
            return n_bands, n_rows
    raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}.")


def find_duplicate_paragraphs(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Return every paragraph with an exact or near duplicate in any document, including its own.

    The columns are ``doc_id``, the byte range ``start`` to ``end``, ``first`` (the ``doc_id`` and ``start`` of the
    cluster's first occurrence) and ``removed`` (true for all other occurrences). Duplicate input rows count as one
    document.
    """
    candidates = store(_find_candidates(select_id_and_text(docs), settings))
    position = struct("doc_id", "start")
    exact_groups = candidates.groupBy("digest").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )

    lines = candidates.filter(size("bands") > 0).groupBy("digest")
    lines = lines.agg(
        F.min(position).alias("first"),
        *(first(name).alias(name) for name in ("shingles", "bands")),
    )
    lines = store(lines.withColumn("set_id", monotonically_increasing_id()))
    clustered = with_component_id(
        lines.select("set_id", "digest", "first"),
        "set_id",
        _cluster_lines(lines, settings.percent),
    )
    clustered = store(clustered)
    clusters = clustered.groupBy("component_id").agg(
        F.min("first").alias("first_alike"), count("*").alias("n_sets")
    )
    near_duplicates = salted_join(
        clustered, clusters.filter("n_sets > 1"), ["component_id"]
    ).select("digest", "first_alike")

    canonical = exact_groups.join(near_duplicates, "digest", "left").filter(
        "first != last OR first_alike IS NOT NULL"
    )
    canonical = canonical.select("digest", least("first", "first_alike").alias("first"))
    duplicates = salted_join(
        candidates.select("doc_id", "start", "end", "digest"), canonical, ["digest"]
    ).drop("digest")
    return (
        duplicates.repartition("doc_id")
        .distinct()
        .withColumn("removed", position != col("first"))
    )


def dedup_paragraphs(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Return each ``doc_id`` with its ``text``, keeping only the first occurrence of each paragraph.

    ``n_repeated`` counts the document's paragraphs that have a duplicate, including first occurrences. ``spans``
    are the removed byte ranges, covering ``n_removed`` of the original ``n_bytes``. ``kept_in`` lists the documents
    that contain the first occurrences of the removed paragraphs.
    """
    is_removed = col("removed")
    removals = find_duplicate_paragraphs(docs, settings).groupBy("doc_id")
    removals = removals.agg(
        count("*").alias("n_repeated"),
        array_sort(collect_set(when(is_removed, col("first.doc_id")))).alias("kept_in"),
        collect_list(when(is_removed, struct("start", "end"))).alias("spans"),
    )
    return remove_spans(select_id_and_text(docs), store(removals)).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        coalesce("n_repeated", lit(0)).alias("n_repeated"),
        "n_bytes",
        "n_removed",
        "spans",
        coalesce("kept_in", array()).alias("kept_in"),
    )


def _cluster_lines(lines: DataFrame, percent: int) -> DataFrame:
    """Join lines on band key, verify their exact Jaccard similarity and return the connected components."""
    entries = lines.select("set_id", explode("bands").alias("band"))
    entries = store(
        salted_join(
            entries, entries.groupBy("band").count().filter("count > 1"), ["band"]
        )
    )
    is_large_bucket = col("count") > MAX_PAIRWISE_BUCKET_SIZE
    sets = lines.select("set_id", "shingles")

    small_buckets = entries.filter(~is_large_bucket).select("set_id", "band")
    pairs = (
        small_buckets.toDF("left_id", "band")
        .join(small_buckets.toDF("right_id", "band"), "band")
        .filter("left_id < right_id")
    )
    pairs = pairs.drop("band").distinct()
    pairs = pairs.join(sets.toDF("left_id", "left"), "left_id").join(
        sets.toDF("right_id", "right"), "right_id"
    )
    overlap = size(array_intersect("left", "right")).cast("long")
    edges = pairs.filter(
        (100 + percent) * overlap
        >= percent * (size("left").cast("long") + size("right"))
    )

    large_bucket_sets = store(
        sets.join(entries.filter(is_large_bucket), "set_id", "left_semi")
    )
    return find_components(
        edges.select("left_id", "right_id").union(
            SetJoin(large_bucket_sets, percent).spanning_links()
        )
    )


def _find_candidates(docs: DataFrame, settings: ParagraphSettings) -> DataFrame:
    """Return paragraphs that share a band key. ``shingles`` and ``bands`` are only populated for lines."""

    def build_key_records(block: pa.RecordBatch) -> np.ndarray:
        paragraphs = _Paragraphs(block, settings)
        lines = np.flatnonzero(paragraphs.is_line)
        chunks = np.flatnonzero(~paragraphs.is_line)
        bands = _compute_band_keys(paragraphs.shingles(lines), settings)
        indices = np.concatenate([np.repeat(lines, bands.sizes), chunks])
        keys = np.concatenate([bands.values, paragraphs.content_hashes(chunks)])
        doc_ids = block["doc_id"].to_numpy()[paragraphs.owners[indices]]
        return make_records(
            _BAND_KEY_DTYPE,
            key=keys,
            doc_id=doc_ids,
            number=indices - paragraphs.offsets[paragraphs.owners[indices]],
        )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            paragraphs = _Paragraphs(block, settings)
            doc_indices = parent_indices(block["numbers"].value_lengths().to_numpy())
            indices = (
                paragraphs.offsets[doc_indices] + block["numbers"].flatten().to_numpy()
            )
            indices = indices[indices < paragraphs.offsets[doc_indices + 1]]
            sets = paragraphs.shingles(indices).distinct()
            line_shingles = sets.cut(
                sizes_to_offsets(sets.sizes)[:-1],
                sets.sizes * paragraphs.is_line[indices],
            )
            columns = [
                block["doc_id"].take(paragraphs.owners[indices]),
                *paragraphs.byte_ranges(indices),
                sets.digests(),
            ]
            columns += [
                line_shingles.to_arrow(),
                _compute_band_keys(line_shingles, settings).to_arrow(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "end", "digest", "shingles", "bands"]
            )

    collisions = find_duplicate_key_records(
        docs, build_key_records, _BAND_KEY_DTYPE, BYTES_PER_BAND_KEY
    )
    paragraph_numbers = store(
        collisions.groupBy("doc_id").agg(collect_set("number").alias("numbers"))
    )
    schema = "doc_id bigint, start int, end int, digest binary, shingles array<bigint>, bands array<bigint>"
    return docs.join(paragraph_numbers, "doc_id").mapInArrow(extract_candidates, schema)


def _compute_band_keys(sets: Hashes, settings: ParagraphSettings) -> Hashes:
    """Compute the LSH band keys of each non-empty list of shingles."""
    n_bands, n_rows = tune_bands(
        settings.percent / 100, settings.recall, settings.max_hashes
    )
    starts = sizes_to_offsets(sets.sizes)[:-1][sets.sizes > 0]
    low = sets.values.astype(np.uint32)
    high = (sets.values >> 32).astype(np.uint32)
    seeds = mix64(
        np.arange(1, n_bands * n_rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(n_bands, n_rows)
    keys = np.repeat(seeds[:, :1], len(starts), axis=1)
    for band, multipliers in enumerate(seeds.astype(np.uint32) | 1):
        for multiplier in multipliers:
            keys[band] = mix64(
                keys[band] + np.minimum.reduceat(low * multiplier + high, starts)
            )
    return Hashes(keys.T.ravel(), n_bands * (sets.sizes > 0))


class _Paragraphs:
    """The lines and content-defined chunks of a block, indexed in document order."""

    def __init__(self, block: pa.RecordBatch, settings: ParagraphSettings):
        data, self._text_offsets = to_utf8_buffers(block["text"])
        self._words = tokenize_whitespace(block["text"])
        self._width = settings.width
        word_hashes, sizes = self._words.hashes
        padded = np.concatenate([word_hashes, np.zeros(settings.width - 1, np.uint64)])
        self._shingles = shingles(
            Hashes(padded, np.array([len(padded)])), settings.width
        )
        word_offsets = sizes_to_offsets(sizes)
        # A text shorter than the shingle width has a single shingle, which must not extend into the next text.
        is_short = (sizes > 0) & (sizes < settings.width)
        short_shingles = shingles(self._words.hashes.take(is_short), settings.width)
        self._shingles.values[word_offsets[:-1][is_short]] = short_shingles.values

        breaks = np.union1d(
            word_offsets,
            np.searchsorted(self._words.starts, np.flatnonzero(data == ord("\n"))),
        )
        is_long = np.diff(breaks) >= settings.min_words
        min_positions = sliding_argmin(
            self._shingles.values, settings.passage_words - settings.min_words + 1
        )
        anchors = min_positions[
            concat_ranges(
                word_offsets[:-1], np.maximum(sizes - settings.passage_words + 1, 0)
            )
        ]
        anchors = anchors[is_run_start(anchors)]

        line_starts = breaks[:-1][is_long]
        is_whole_doc = (
            (sizes > 0)
            & (sizes < settings.passage_words)
            & (np.diff(np.searchsorted(line_starts, word_offsets)) == 0)
        )
        first_words = np.concatenate(
            [line_starts, word_offsets[:-1][is_whole_doc], anchors]
        )
        n_words = np.concatenate(
            [
                np.diff(breaks)[is_long],
                sizes[is_whole_doc],
                np.full(len(anchors), settings.min_words),
            ]
        )
        order = np.argsort(first_words, kind="stable")
        self._firsts = first_words[order]
        self._n_words = n_words[order]
        self.is_line = order < len(first_words) - len(anchors)
        self.offsets = np.searchsorted(self._firsts, word_offsets)
        self.owners = parent_indices(np.diff(self.offsets))

    def shingles(self, indices: np.ndarray) -> Hashes:
        return self._shingles.cut(
            self._firsts[indices],
            np.maximum(self._n_words[indices] - self._width + 1, 1),
        )

    def content_hashes(self, indices: np.ndarray) -> np.ndarray:
        sums = prefix_sum(self._shingles.values)
        first_words = self._firsts[indices]
        return (
            sums[first_words + self._n_words[indices] - self._width + 1]
            - sums[first_words]
        )

    def byte_ranges(self, indices: np.ndarray) -> list[np.ndarray]:
        first_words = self._firsts[indices]
        doc_offsets = self._text_offsets[self.owners[indices]]
        bounds = (
            self._words.starts[first_words],
            self._words.ends[first_words + self._n_words[indices] - 1],
        )
        return [(bound - doc_offsets).astype(np.int32) for bound in bounds]
