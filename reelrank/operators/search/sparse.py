"""Exact search over sparse vectors, given as postings of ``id``, ``term`` and ``weight``.

The number of pairs that share a term is quadratic in the number of vectors, so they are never materialized as
rows. The corpus is partitioned into shards of bounded size and the queries into blocks. Each (block, shard)
pair, called a *tile*, runs as one task that indexes the shard, streams the queries through the index and emits
only the matches selected for each query. No terms are dropped.

The inputs are read more than once, so pass materialized tables or cheap selections from them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelrank.operators.components import connected_components
from reelrank.operators.joins import lookup_join, shuffle_partition_count, union_all
from reelrank.operators.ranking import score_desc_order, top_k
from reelrank.operators.search import kernels, postings, prefixes
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import create_empty_table

# Minimum corpus document frequency and query-corpus pair count for a term to be considered common. Large clusters
# of duplicates produce such terms, so they are looked for among the vectors containing the most common ones.
COMMON_HOLDERS = 256
COMMON_PRODUCTS = 1_000_000
HEAD_TERMS = 256
# Target postings per corpus shard (held in memory), query block (streamed) and bucket (shuffled as one row).
POSTINGS_PER_SHARD = 3_000_000
POSTINGS_PER_BLOCK = 12_000_000
POSTINGS_PER_BUCKET = 100_000
# Indexing this many postings of a shard takes about as long as searching it for one posting of a query.
INDEXED_PER_SEARCHED = 8

PAIR = ["query_id", "match_id"]


def contenders(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    min_shared: int = 1,
    skip_self: bool = False,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return an unranked superset of each query's top ``k`` matches, with shared term counts in ``n_shared``.

    A match needs a positive score and ``min_shared`` terms in common. ``skip_self`` keeps a query from
    matching its own id, and ``excluded`` lists additional ``(query_id, match_id)`` pairs to exclude.
    """
    search = _TiledSearch(queries, corpus)
    if search.common:
        excess_duplicates = _find_excess_duplicates(corpus, k + skip_self, excluded)
        if not excess_duplicates.isEmpty():
            search.leave_out(excess_duplicates)
    exclusions = (
        None
        if excluded is None
        else excluded.selectExpr("query_id AS id", "match_id").dropna()
    )
    search_fn = partial(prefixes.best, k=k, min_shared=min_shared, skip_self=skip_self)
    return search.run(
        search_fn, "score double", "n_shared bigint", query_extras=exclusions
    )


def nearest(queries: DataFrame, corpus: DataFrame, k: int, **filters) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``. ``filters`` are passed to ``contenders``."""
    return top_k(
        contenders(queries, corpus, k, **filters),
        score_desc_order("score", "match_id"),
        k,
        ["query_id"],
    )


def nearest_by_keys(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    query_keys: DataFrame,
    corpus_keys: DataFrame,
    candidates: int,
) -> DataFrame:
    """Retrieve ``candidates`` matches per query and shard by key, then return each query's top ``k`` by exact score.

    The keys are additional postings for the same ids. Self-matches are excluded.
    """
    search_fn = partial(postings.best_of_candidates, k=k, candidates=candidates)
    query_keys, corpus_keys = (
        keys.select("id", "term", "weight") for keys in (query_keys, corpus_keys)
    )
    matches = _TiledSearch(queries, corpus).run(
        search_fn, "score double", query_extras=query_keys, corpus_extras=corpus_keys
    )
    return top_k(matches, score_desc_order("score", "match_id"), k, ["query_id"])


def nearest_by_rare_terms(
    queries: DataFrame, corpus: DataFrame, k: int, slack: float, candidates: int
) -> DataFrame:
    """Retrieve ``candidates`` matches per query by its rarer terms, then return the top ``k`` by exact score.

    The common terms skipped during retrieval add at most ``slack`` to any score. Self-matches are excluded.
    """
    search = _TiledSearch(queries, corpus)
    # Vectors are hash-partitioned, so a shard rarely holds more than twice its share of the candidates.
    per_shard = min(candidates, 2 * candidates // search.n_shards + 2)
    matches = search.run(
        partial(prefixes.best_of_promising, k=k, slack=slack, candidates=per_shard),
        "score double",
    )
    return top_k(matches, score_desc_order("score", "match_id"), k, ["query_id"])


def nearest_within_groups(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    query_groups: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return the top ``k`` positive in-group matches for each distinct ``(group_id, query_id)`` in ``query_groups``.

    ``members`` lists the groups as distinct ``(group_id, match_id)``. A pair is scored once, even if it
    appears in several groups.
    """
    matches = _TiledSearch(queries, corpus).run(
        partial(prefixes.best_in_groups, k=k),
        "score double",
        f"group_id {dict(query_groups.dtypes)['group_id']}",
        query_extras=query_groups.selectExpr("query_id AS id", "group_id").dropna(),
        corpus_extras=members.selectExpr("match_id AS id", "group_id").dropna(),
    )
    return top_k(
        matches.select("group_id", *PAIR, "score"),
        score_desc_order("score", "match_id"),
        k,
        ["group_id", "query_id"],
    )


def pairs_above(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each pair of unit vectors scoring at least ``threshold`` once, with the lower id first."""
    search_fn = partial(prefixes.above, least=_min_score_for_threshold(threshold))
    return _TiledSearch(vectors, vectors).run(
        search_fn, "score double", "n_shared bigint"
    )


def links_above(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``(query_id, match_id)`` edges with the same connected components as ``pairs_above``.

    A tile emits no more edges than it has vectors, so a cluster of near-duplicates doesn't expand into all pairs.
    All vectors are first compared with pivots: the vector with the highest weight for each common term. Members
    of the largest resulting component are never compared with each other.
    """
    search_fn = partial(prefixes.links, least=_min_score_for_threshold(threshold))
    search, edges = _TiledSearch(vectors, vectors), []
    if search.common:
        top_postings = top_k(
            vectors.filter(col("term").isin(search.common)),
            [desc("weight"), "id"],
            1,
            ["term"],
        )
        pivots = materialize(
            vectors.join(broadcast(top_postings.select("id")), "id", "left_semi")
        )
        components = connected_components(_TiledSearch(vectors, pivots).run(search_fn))
        largest_component = (
            components.groupBy("root").count().orderBy(desc("count"), "root").limit(1)
        )
        member_ids = components.join(broadcast(largest_component), "root").selectExpr(
            "node AS id"
        )
        search = _TiledSearch(
            lookup_join(vectors, member_ids, "id", "left_anti"), vectors
        )
        edges.append(components.toDF(*PAIR))
    return connected_components(union_all([*edges, search.run(search_fn)])).toDF(*PAIR)


def fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    """Compute a 128-bit content hash (``print``) per ``id``, without collecting any vector's postings in one place."""
    hashes = (
        bit_xor(xxhash64(lit(seed), "term", rint(col("weight") * 1e12)))
        for seed in range(2)
    )
    return vectors.groupBy("id").agg(array(*hashes).alias("print"))


def _find_excess_duplicates(
    corpus: DataFrame, n_to_keep: int, excluded: DataFrame | None
) -> DataFrame:
    """Return the ids of duplicate vectors that can never reach the top k, since ties go to the lower id."""
    fingerprints = materialize(fingerprint_vectors(corpus))
    if excluded is not None:
        exclusions = lookup_join(
            excluded.distinct(), fingerprints.toDF("match_id", "print"), "match_id"
        )
        n_to_keep += (
            exclusions.groupBy("query_id", "print")
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
    cutoffs = top_k(fingerprints, ["id"], n_to_keep, ["print"]).filter(
        col("rank") == n_to_keep
    )
    duplicates = lookup_join(
        fingerprints, cutoffs.selectExpr("print", "id AS last_id"), "print"
    )
    return materialize(duplicates.filter("id > last_id").select("id"))


def _min_score_for_threshold(threshold: float) -> float:
    """Return the lowest score that rounds to the threshold at nine decimal places."""
    if threshold < kernels.TIE_MARGIN:
        raise ValueError("The threshold must be positive.")
    return threshold - 0.5 / kernels.SCORE_SCALE


def _choose_num_query_blocks(
    n_query_postings: float, n_corpus_postings: float, n_shards: int, cores: int
) -> int:
    """Return the block count that minimizes estimated runtime. Tiles take about equally long, so they run in waves."""

    def estimate_runtime(n_blocks: int) -> float:
        return math.ceil(n_blocks * n_shards / cores) * (
            n_query_postings / n_blocks
            + n_corpus_postings / n_shards / INDEXED_PER_SEARCHED
        )

    min_blocks = int(n_query_postings // POSTINGS_PER_BLOCK) + 1
    return min(range(min_blocks, min_blocks + cores), key=estimate_runtime)


class _TiledSearch:
    """Searches query postings against corpus postings over a grid of tiles, and tracks their ``common`` terms."""

    def __init__(self, queries: DataFrame, corpus: DataFrame):
        self._spark = queries.sparkSession
        columns = "bigint(id) AS id", "term", "double(weight) AS weight"
        self._sides = [
            side.selectExpr(*columns).dropna(subset=["id", "term"])
            for side in (queries, corpus)
        ]
        all_postings = union_all(
            side.withColumn("held", lit(side_index))
            for side_index, side in enumerate(self._sides)
        )
        corpus_freq = F.sum("held").cast("double")
        query_freq = F.sum(1 - col("held"))
        term_stats = all_postings.rollup("term").agg(
            query_freq,
            corpus_freq.alias("holders"),
            (query_freq * corpus_freq).alias("products"),
        )
        is_common = (col("holders") >= COMMON_HOLDERS) & (
            col("products") >= COMMON_PRODUCTS
        )
        term_stats = term_stats.filter(is_common | col("term").isNull()).orderBy(
            desc("products"), asc_nulls_first("term")
        )
        (_, *self._sizes, _), *common_rows = term_stats.limit(
            HEAD_TERMS + 1
        ).collect() or [(None, 0, 0, 0)]
        self.common = [row.term for row in common_rows]
        self.n_shards = int(self._sizes[1] // POSTINGS_PER_SHARD) + 1

    def leave_out(self, ids: DataFrame) -> None:
        """Remove the vectors with the given ids from the corpus."""
        self._sides[1] = lookup_join(self._sides[1], ids, "id", "left_anti")

    def run(
        self,
        search_fn: Callable,
        *columns: str,
        query_extras: DataFrame | None = None,
        corpus_extras: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``search_fn`` on every tile and return the matched pairs with the additional ``columns``."""
        (queries, corpus), (n_query_postings, n_corpus_postings) = (
            self._sides,
            self._sizes,
        )
        n_shards = self.n_shards
        n_blocks = _choose_num_query_blocks(
            n_query_postings,
            n_corpus_postings,
            n_shards,
            self._spark.sparkContext.defaultParallelism,
        )

        blocks = self._packed(
            queries, query_extras, n_query_postings, n_blocks
        ).selectExpr(
            "*",
            "true AS is_query",
            f"bucket % {n_blocks} AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
        )
        shards = self._packed(
            corpus, corpus_extras, n_corpus_postings, n_shards
        ).selectExpr(
            "*",
            "false AS is_query",
            f"bucket % {n_shards} AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )
        tile_id = (col("block") * n_shards + col("shard")).cast("int")
        tiles = (
            blocks.unionByName(shards)
            .repartitionById(n_blocks * n_shards, tile_id)
            .sortWithinPartitions("is_query")
        )
        schema = StructType.fromDDL(
            ", ".join(["query_id bigint", "match_id bigint", *columns])
        )
        return tiles.mapInArrow(
            partial(postings.search_tile, search_fn, schema.names), schema
        )

    def _packed(
        self, side: DataFrame, extras: DataFrame | None, size: float, n_splits: int
    ) -> DataFrame:
        """Serialize whole vectors into one row per ``bucket``, with the same number of buckets per split."""
        n_buckets = n_splits * (int(size // (n_splits * POSTINGS_PER_BUCKET)) + 1)
        bucket = pmod(xxhash64("id"), lit(n_buckets))
        n_partitions = min(n_buckets, shuffle_partition_count(self._spark))
        tables = side, (
            create_empty_table(self._spark, "id bigint") if extras is None else extras
        )
        tables = (
            df.withColumn("id", col("id").cast("bigint")).withColumn("bucket", bucket)
            for df in tables
        )
        side, extras = (
            df.repartition(n_partitions, "bucket").groupBy("bucket") for df in tables
        )
        return side.cogroup(extras).applyInArrow(
            postings.pack, "bucket bigint, postings binary, extras binary"
        )
