"""An exact Jaccard similarity join on word n-grams, using vertical partitioning (Rong et al., ICDE 2017).

All n-grams are ordered globally, rarest first, and that order is range-partitioned into fragments. Every set is
split at the same pivots. A pair's overlap is counted per fragment, and the partial counts are summed.

Lossless filters prune the candidate pairs. Documents with too many n-grams that occur nowhere else are excluded
up front. Identical sets are deduplicated before the join. Two sets are only compared if they share an n-gram early
enough in the order to still reach the required overlap (prefix and positional filtering; Xiao et al., WWW 2008),
and if their bitmaps don't already differ in too many bits (Sandes et al., Information Systems 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from reelrank.llm.arrays import sizes_to_offsets, make_records
from reelrank.llm.clusters import find_components, with_component_id
from reelrank.llm.exchange import store, find_duplicate_key_records
from reelrank.llm.texts import (
    Hashes,
    blocks,
    select_id_and_text,
    shingles,
    tokenize_whitespace,
)
from reelrank.operators.joins import lookup_join, salted_join

FRAGMENTS = 8
BITMAP_WORDS = 16
BYTES_PER_WORD = 6

_POSTING_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8")])
_SET_METADATA_COLUMNS = ["set_id", "size", "reach", "bitmap"]


class NgramJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by 64-bit hash. A text
    shorter than ``width`` words is a single shingle. A text without words has no shingles and never matches.
    Duplicate rows count as one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        n_fragments: int = FRAGMENTS,
    ):
        self._profiles = store(_profiles(select_id_and_text(docs), width, percent))
        self._linkable = self._profiles.filter(col("digest").isNotNull())
        dedup_aggs = F.min("doc_id").alias("set_id"), first("shingles").alias(
            "shingles"
        )
        self._sets = store(self._linkable.groupBy("digest").agg(*dedup_aggs))
        self._join = SetJoin(self._sets, percent, n_fragments)

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (the lowest id with identical shingles)."""
        duplicates = lookup_join(
            self._linkable.select("doc_id", "digest"),
            self._sets.select("digest", "set_id"),
            "digest",
        )
        duplicates = (
            duplicates.filter("doc_id != set_id")
            .groupBy("doc_id")
            .agg(F.min("set_id").alias("set_id"))
        )
        members = self._profiles.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        return members.withColumn("set_id", coalesce("set_id", "doc_id"))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets; see :meth:`SetJoin.pairs`."""
        return self._join.pairs()

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its component)."""
        return with_component_id(
            self.members(), "set_id", find_components(self._join.spanning_links())
        ).drop("set_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row for the lowest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    canonical_ids = store(
        NgramJoin(docs, width, percent)
        .groups()
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's shingle count, plus its shingles and their digest if enough are shared to match."""

    def build_shingle_sets(block: pa.RecordBatch) -> Hashes:
        return shingles(tokenize_whitespace(block["text"]).hashes, width).distinct()

    def extract_postings(block: pa.RecordBatch) -> np.ndarray:
        sets = build_shingle_sets(block)
        return make_records(
            _POSTING_DTYPE,
            key=sets.values,
            doc_id=np.repeat(block["doc_id"].to_numpy(), sets.sizes),
        )

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = build_shingle_sets(block)
            is_candidate = (sets.sizes > 0) & (
                100 * block["count"].fill_null(0).to_numpy() >= percent * sets.sizes
            )
            candidate_sets = sets.cut(
                sizes_to_offsets(sets.sizes)[:-1], sets.sizes * is_candidate
            )
            digests = candidate_sets.digests().take(
                pa.array(np.arange(len(block)), mask=~is_candidate)
            )
            columns = [block["doc_id"], sets.sizes, digests, candidate_sets.to_arrow()]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "shingles"]
            )

    shared_counts = store(
        find_duplicate_key_records(
            docs, extract_postings, _POSTING_DTYPE, BYTES_PER_WORD
        )
        .groupBy("doc_id")
        .count()
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    return docs.join(shared_counts, "doc_id", "left").mapInArrow(build_profiles, schema)


class SetJoin:
    """Set similarity self-join on any DataFrame with a unique ``set_id`` and an array of distinct ``shingles``.

    Shingles that occur in exactly the same sets are adjacent in the global order and are indexed as one run, keyed
    by a hash of those set ids (``holders``). A run's ``reach`` is the length of the set's suffix starting at that
    run, which bounds the overlap with any set whose first shared shingle is in the run. Each shingle also toggles
    one bit of its set's ``bitmap``, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """

    def __init__(self, sets: DataFrame, percent: int, n_fragments: int = FRAGMENTS):
        self._percent = percent
        postings = sets.selectExpr(
            "set_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        sort_key_aggs = count("*").alias("frequency"), bit_xor(
            xxhash64("set_id")
        ).alias("holders")
        shingle_order = store(
            postings.groupBy("shingle").agg(*sort_key_aggs).filter("frequency > 1")
        )

        position = col("frequency") + col("holders") / 2.0**64
        probabilities = [i / n_fragments for i in range(1, n_fragments)]
        pivots = shingle_order.select(position.alias("position")).approxQuantile(
            "position", probabilities, 0.01
        )
        self._fragments = sequence(lit(0), lit(len(pivots)))
        fragment = sum(((position > pivot).cast("int") for pivot in pivots), lit(0))

        shared_postings = lookup_join(postings, shingle_order, "shingle").repartition(
            "set_id"
        )
        runs = shared_postings.groupBy("set_id", "size", "frequency", "holders")
        runs = runs.agg(collect_list("shingle").alias("shingles"))
        suffix_window = Window.partitionBy("set_id").orderBy(
            desc("frequency"), desc("holders")
        )
        set_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        suffix_length = F.sum(size("shingles")).over(suffix_window)
        mean_frequency = F.sum(size("shingles") * col("frequency")).over(
            set_window
        ) / col("size")
        runs = store(
            runs.withColumns(
                {
                    "reach": suffix_length,
                    "commonness": mean_frequency,
                    "fragment": fragment,
                }
            )
        )

        word_index = f"pmod(shingle >> 6, {BITMAP_WORDS})"
        bit_mask = "1L << int(shingle & 63)"
        word_exprs = (
            f"bit_xor(if({word_index} = {i}, {bit_mask}, 0))"
            for i in range(BITMAP_WORDS)
        )
        bitmaps = postings.groupBy("set_id").agg(
            array(*map(expr, word_exprs)).alias("bitmap")
        )
        prefixes = runs.filter(100 * col("reach") >= percent * col("size")).join(
            bitmaps, "set_id"
        )
        self._prefixes = store(
            prefixes.select("holders", "commonness", *_SET_METADATA_COLUMNS)
        )
        segment = flatten(collect_list("shingles")).alias("segment")
        self._segments = store(runs.groupBy("set_id", "fragment").agg(segment))

    def pairs(self) -> DataFrame:
        """Return all matching pairs as ``left_id`` < ``right_id``, with their ``overlap`` and ``jaccard``.

        The output is quadratic in cluster size. :meth:`spanning_links` connects a cluster with far fewer edges.
        """
        singletons = self._prefixes.withColumn("component_id", col("set_id"))
        return self._verified(self._across_components(singletons, singletons))

    def spanning_links(self) -> DataFrame:
        """Return id pairs that form the same connected components as all matching pairs do.

        For each run and set size, the set with the highest ``commonness`` is the leader and is compared with the
        others of that size. In the runs where it leads the most sets, it is compared with the other sizes too. This
        connects a near-duplicate cluster in linear time. A second pass compares all candidate pairs that are still
        in different components.
        """
        leader = max_by(
            struct(*_SET_METADATA_COLUMNS), struct("commonness", "set_id")
        ).alias("other")
        leaders = self._prefixes.groupBy("holders", "size").agg(
            leader, count("*").alias("n_led")
        )
        leader_window = Window.partitionBy("other.set_id").orderBy(
            desc("n_led"), desc("other.reach")
        )
        leaders = leaders.select(
            "holders",
            "other",
            (row_number().over(leader_window) <= 2).alias("meets_all"),
        )
        candidates = salted_join(self._prefixes, leaders, ["holders"])
        candidates = candidates.filter(
            "set_id != other.set_id AND (meets_all OR size = other.size)"
        )
        candidates = candidates.filter(self._reaches_fit() & self._bitmaps_fit())
        components = find_components(
            self._verified(candidates).select("left_id", "right_id")
        )

        members = store(with_component_id(self._prefixes, "set_id", components))
        largest = max_by("component_id", struct("count", "component_id")).alias(
            "largest"
        )
        largest = (
            members.groupBy("holders", "component_id")
            .count()
            .groupBy("holders")
            .agg(largest)
        )
        probes = store(
            salted_join(members, largest, ["holders"]).filter("component_id != largest")
        )
        return components.union(
            self._verified(self._across_components(probes, members)).select(
                "left_id", "right_id"
            )
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self._percent * (total_size - overlap)

    def _reaches_fit(self) -> Column:
        return self._is_enough(
            least("reach", "other.reach"), col("size") + col("other.size")
        )

    def _bitmaps_fit(self) -> Column:
        hamming = expr(
            " + ".join(
                f"bit_count(bitmap[{i}] ^ other.bitmap[{i}])"
                for i in range(BITMAP_WORDS)
            )
        )
        total_size = col("size") + col("other.size")
        return self._is_enough((total_size - hamming) / 2, total_size)

    def _across_components(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Generate candidate pairs of probes and members that share a run but are in different components.

        The positional filter is evaluated per distinct size and reach in a run, rather than per member.
        """
        join_keys = ["holders", "size", "reach"]
        probes = probes.select(
            "holders", struct(*_SET_METADATA_COLUMNS, "component_id").alias("other")
        )
        eligible = salted_join(
            probes, members.select(*join_keys).distinct(), ["holders"]
        ).filter(self._reaches_fit())
        candidates = salted_join(members, eligible, join_keys)
        return candidates.filter("component_id != other.component_id").filter(
            self._bitmaps_fit()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        id_columns = "set_id", "other.set_id"
        total_size = (col("size") + col("other.size")).alias("sizes")
        pairs = candidates.select(
            least(*id_columns).alias("left_id"),
            greatest(*id_columns).alias("right_id"),
            total_size,
        )
        pair_fragments = joined = store(pairs.distinct()).withColumn(
            "fragment", explode(self._fragments)
        )
        for side in ("left", "right"):
            join_keys = [f"{side}_id", "fragment"]
            joined = lookup_join(
                joined,
                self._segments.toDF(*join_keys, f"{side}_segment"),
                join_keys,
                like=pair_fragments,
            )
        fragment_overlap = size(array_intersect("left_segment", "right_segment"))
        overlaps = joined.groupBy("left_id", "right_id", "sizes").agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        matches = overlaps.filter(self._is_enough(col("overlap"), col("sizes")))
        return matches.withColumn(
            "jaccard", col("overlap") / (col("sizes") - col("overlap"))
        ).drop("sizes")
