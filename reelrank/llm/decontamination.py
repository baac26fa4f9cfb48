"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in a corpus.

Each document passage is compared with the benchmark passages by cosine similarity in a latent semantic space.
Candidates must also meet a TF-IDF similarity threshold. The word-level longest common subsequence (LCS) then
measures how much of the item is present, with a lower threshold when the answer appears nearby.

Latent similarity is less reliable for short items, and degrades as the benchmark grows. A passage that shares an
exact n-gram with an item is therefore a candidate regardless of similarity, so verbatim copies are never missed.

The benchmark is the query set: it is sent to the tasks in size-bounded chunks, and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from reelrank.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)
from reelrank.llm.exchange import store
from reelrank.llm.latent import (
    HALF_PASSAGE_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from reelrank.llm.texts import (
    Hashes,
    blocks,
    select_id_and_text,
    tokenize_alphanumeric,
    shingles,
)
from reelrank.operators.joins import union_all
from reelrank.sources.tables import create_empty_table

LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, lcs_share double, has_answer boolean"
)
BENCHMARK_BYTES_PER_PASS = 4 * 2**20

_SCORES_PER_STEP = 2**20
_LEAKS = pa.schema(
    dict(
        doc_id=pa.int64(),
        item_id=pa.int64(),
        cosine=pa.float64(),
        lcs_share=pa.float64(),
        has_answer=pa.bool_(),
    )
)
# (document passage indices, item passage indices, cosine similarities)
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Contamination search settings. The latent space has ``rank`` dimensions over ``n_terms`` hashed terms.

    Candidates must reach ``min_cosine`` in the latent space and ``min_word_cosine`` between TF-IDF vectors. Both
    thresholds are scaled down for items shorter than a passage. An item is leaked if its LCS with a window of about
    twice its length covers ``min_share`` of its words, or ``min_share_with_answer`` when the answer is nearby.
    Items shorter than ``min_words`` are skipped because they could match by chance. A passage that shares an
    n-gram of that length with an item bypasses both cosine thresholds.
    """

    rank: int = 128
    n_terms: int = 2**14
    min_cosine: float = 0.5
    min_word_cosine: float = 0.3
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_words: int = 8
    closing_words: int = 5


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each leaked ``(doc_id, item_id)`` pair with its maximum ``cosine``, ``lcs_share`` and ``has_answer``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A missing answer defaults to the item's last
    ``closing_words`` words. Case and ASCII punctuation are ignored, as are items with a null id or text.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(coalesce(answer, lit(""))).alias("answer"),
    )
    items = store(items.dropna().distinct())
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer") + 16)
    ).first()[0]
    if not total_bytes:
        return create_empty_table(spark, LEAKS_SCHEMA)
    space = fit_latent_space(docs, items, settings.rank, settings.n_terms)

    def find_chunk_leaks(chunk: pa.Table) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _ItemIndex(chunk, space, settings)
            for block in blocks(batches):
                if rows := list(index.leaks(block)):
                    yield pa.record_batch(list(zip(*rows)), schema=_LEAKS)

        return store(docs.mapInArrow(search_partition, LEAKS_SCHEMA))

    n_chunks = total_bytes // BENCHMARK_BYTES_PER_PASS + 1
    chunk_id = pmod(xxhash64(*items.columns), lit(n_chunks))
    leaks = union_all(
        find_chunk_leaks(items.filter(chunk_id == i).toArrow()) for i in range(n_chunks)
    )
    return leaks.groupBy("doc_id", "item_id").agg(
        *(F.max(name).alias(name) for name in _LEAKS.names[2:])
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, leaked ``item_ids`` and max ``lcs_share`` (0 if clean)."""
    aggregations = sort_array(collect_list("item_id")).alias("item_ids"), F.max(
        "lcs_share"
    ).alias("lcs_share")
    leaks = (
        find_benchmark_leaks(docs, benchmark, settings)
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    return (
        select_id_and_text(docs)
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("lcs_share", lit(0.0)).alias("lcs_share"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark item, keeping all input columns."""
    return docs.join(
        store(find_benchmark_leaks(docs, benchmark, settings).select("doc_id")),
        "doc_id",
        "left_anti",
    )


class LcsMatcher:
    """Computes the longest common subsequence length against a fixed word list using a bit-parallel algorithm."""

    def __init__(self, words: list):
        self.size = len(words)
        self._places: dict = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def length(self, others: list) -> int:
        row = full_mask = (1 << self.size) - 1
        for position_mask in filter(None, map(self._places.get, others)):
            matched = row & position_mask
            row = (row + matched | row - matched) & full_mask
        return self.size - row.bit_count()


class _ItemIndex:
    """Per-task search index over one chunk of the benchmark."""

    def __init__(self, items: pa.Table, space: LatentSpace, settings: SearchSettings):
        self._space, self._settings = space, settings
        words, answers = (
            tokenize_alphanumeric(items[name].combine_chunks()).hashes
            for name in ("text", "answer")
        )
        is_searchable = words.sizes >= settings.min_words
        self._ids = items["item_id"].to_numpy()[is_searchable].tolist()
        self._words = words.take(is_searchable).lists()
        self._answers = answers.take(is_searchable).lists()

        passages = Passages(words.take(is_searchable), settings.n_terms)
        self._owners = passages.owners
        self._directions = _l2_normalize(space.embed(passages))
        length_factors = np.sqrt(
            np.count_nonzero(passages.terms, axis=1) / PASSAGE_WORDS, dtype=np.float32
        )
        self._min_cosines = settings.min_cosine * np.minimum(1, length_factors / 0.75)
        self._min_products = (
            settings.min_word_cosine * length_factors / passages.scales(space.idf)
        )
        # Term counts per passage, hashed into one table. Collisions can only cause false positive candidates.
        self._bits = max(passages.terms.size.bit_length() + 5, 16)
        self._counts = np.zeros(2**self._bits, np.uint8)
        np.add.at(
            self._counts,
            self._slots(np.arange(len(length_factors)), passages.terms),
            passages.terms > 0,
        )

        ngrams = shingles(words.take(is_searchable), settings.min_words)
        self._runs, self._run_columns = _index_ngrams_by_passage(
            ngrams, np.arange(len(ngrams.values)), passages
        )
        # Prefilter on the hash prefix so almost all document n-grams skip the binary search.
        self._has_run = np.zeros(2**self._bits, bool)
        self._has_run[self._runs >> 64 - self._bits] = True

    def leaks(self, block: pa.RecordBatch) -> Iterator[tuple]:
        words = tokenize_alphanumeric(block["text"]).hashes
        passages = Passages(words, self._settings.n_terms)
        embeddings = _l2_normalize(self._space.embed(passages))
        pairs = chain(
            self._close_pairs(passages, embeddings),
            self._pairs_sharing_a_run(words, passages, embeddings),
        )
        candidates: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for rows, columns, cosines in pairs:
            match_arrays = (
                passages.owners[rows],
                self._owners[columns],
                passages.first_words[rows],
                cosines,
            )
            for doc_idx, item_idx, passage_start, cosine in zip(
                *(values.tolist() for values in match_arrays)
            ):
                candidates.setdefault((doc_idx, item_idx), []).append(
                    (passage_start, cosine)
                )

        words_by_doc = words.lists()
        doc_ids = block["doc_id"].to_pylist()
        for (doc_idx, item_idx), matches in candidates.items():
            passage_starts, cosines = zip(*matches)
            if best_match := max(
                self._evidence(words_by_doc[doc_idx], item_idx, set(passage_starts)),
                default=None,
            ):
                yield doc_ids[doc_idx], self._ids[item_idx], max(cosines), *best_match

    def _slots(self, columns: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return (
            (columns.astype(np.uint64)[:, None] << 32 | terms) * GOLDEN_RATIO_64
            >> 64 - self._bits
        ).view(np.int64)

    def _close_pairs(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[_Pairs]:
        """Yield document-item passage pairs that meet both the latent and TF-IDF similarity thresholds."""
        scales = passages.scales(self._space.idf)
        idf_squared = self._space.idf**2
        batch_size = _SCORES_PER_STEP // (len(self._owners) + 1) + 1
        for start in range(0, len(embeddings), batch_size):
            cosines = embeddings[start : start + batch_size] @ self._directions.T
            candidate_indices = np.flatnonzero(cosines >= self._min_cosines)
            rows, columns = np.divmod(
                candidate_indices + start * len(self._owners), max(len(self._owners), 1)
            )
            terms = passages.terms[rows]
            counts = self._counts.take(self._slots(columns, terms)).astype(np.float32)
            is_match = (
                np.einsum("ij,ij->i", idf_squared.take(terms), counts) * scales[rows]
                >= self._min_products[columns]
            )
            yield rows[is_match], columns[is_match], cosines.take(
                candidate_indices[is_match]
            )

    def _pairs_sharing_a_run(
        self, words: Hashes, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[_Pairs]:
        """Yield document-item passage pairs that share an n-gram of ``min_words`` words."""
        ngrams = shingles(words, self._settings.min_words)
        candidate_indices = np.flatnonzero(
            self._has_run.take((ngrams.values >> 64 - self._bits).view(np.int64))
        )
        hashes, passage_ids = _index_ngrams_by_passage(
            ngrams, candidate_indices, passages
        )
        starts = np.searchsorted(self._runs, hashes)
        sizes = np.searchsorted(self._runs, hashes, "right") - starts
        for batch in slice_by_weight(sizes, _SCORES_PER_STEP // self._settings.rank):
            rows = np.repeat(passage_ids[batch], sizes[batch])
            columns = self._run_columns[concat_ranges(starts[batch], sizes[batch])]
            rows, columns = np.divmod(
                np.unique(rows * len(self._owners) + columns), max(len(self._owners), 1)
            )
            yield rows, columns, np.einsum(
                "ij,ij->i", embeddings[rows], self._directions[columns]
            )

    def _evidence(
        self, doc_words: np.ndarray, item_idx: int, passage_starts: set[int]
    ) -> Iterator[tuple[float, bool]]:
        """Yield ``(lcs_share, has_answer)`` for each window near the candidate passages that leaks the item.

        The LCS is computed only in regions with enough bag-of-words overlap with the item.
        """
        words = self._words[item_idx]
        settings = self._settings
        answer = (
            self._answers[item_idx]
            if len(self._answers[item_idx])
            else words[-settings.closing_words :]
        ).tobytes()
        stride = len(words) // 2 + 1
        item_words = words.tolist()
        radius = (HALF_PASSAGE_WORDS + len(words)) // stride + 2
        answer_length = len(answer) // doc_words.itemsize

        window_starts = set()
        for center in {
            (passage_start + HALF_PASSAGE_WORDS) // stride
            for passage_start in passage_starts
        }:
            nearby_starts = range(
                max(center - radius, 0) * stride, (center + radius - 1) * stride, stride
            )
            region = doc_words[
                nearby_starts[0] : nearby_starts[-1] + 4 * stride + answer_length
            ]
            threshold = (
                settings.min_share_with_answer
                if answer in region.tobytes()
                else settings.min_share
            )
            if (
                sum(map(set(region.tolist()).__contains__, item_words)) / len(words)
                >= threshold
            ):
                window_starts.update(nearby_starts)

        matcher = LcsMatcher(item_words if window_starts else [])
        for start in window_starts:
            lcs_share = matcher.length(
                doc_words[start : start + 4 * stride].tolist()
            ) / len(words)
            has_answer = (
                answer
                in doc_words[start : start + 4 * stride + answer_length].tobytes()
            )
            if lcs_share >= (
                settings.min_share_with_answer if has_answer else settings.min_share
            ):
                yield lcs_share, has_answer


def _index_ngrams_by_passage(
    ngrams: Hashes, indices: np.ndarray, passages: Passages
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the selected n-grams and the passages they start in, with pairs deduplicated."""
    text_indices = parent_indices(ngrams.sizes)[indices]
    offsets = np.searchsorted(passages.owners, np.arange(len(ngrams.sizes) + 1))
    local_passage_ids = (
        indices - sizes_to_offsets(ngrams.sizes)[text_indices]
    ) // HALF_PASSAGE_WORDS
    order = np.argsort(ngrams.values[indices], kind="stable")
    hashes = ngrams.values[indices[order]]
    passage_ids = np.minimum(
        offsets[text_indices] + local_passage_ids, offsets[text_indices + 1] - 1
    )[order]
    is_first = is_run_start(hashes, passage_ids)
    return hashes[is_first], passage_ids[is_first]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )
