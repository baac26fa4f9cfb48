"""Approximate nearest-neighbour search, tuned automatically to an accuracy target.

The candidate set starts small and is expanded until it meets the target. Accuracy is measured on a fixed-size random
sample of probe queries, whose exact results are computed once; the mean loss plus two standard errors must be within
the target. Only candidate selection is approximate: all returned scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.operators.joins import lookup_join, spread
from reelrank.operators.ranking import top_k
from reelrank.operators.search import dense, kernels, sparse
from reelrank.sources.scratch import materialize, release
from reelrank.sources.tables import create_empty_table

ACCURACY = 0.96
N_PROBE_QUERIES = 500
EXPANSION_FACTOR = 4

# Initial search parameters. Term combinations improve narrow searches, and expansion makes up for any remaining loss.
INITIAL_CHAMPION_LIST_SIZE = 64
COMBINED_TERMS = 3
INITIAL_SLACK = 0.25
INITIAL_SHORTLIST_SIZE = 160
N_REPRESENTATIVES = 512
# Shortlists are broadcast, so fall back to exact search above this total number of entries.
MAX_SHORTLIST_ENTRIES = 2_000_000
# Terms are low-weight if a shared term contributes less than this to a score, on average.
LOW_WEIGHT_PRODUCT_THRESHOLD = 0.05


def text_neighbors(
    vectors: DataFrame,
    k: int,
    accuracy: float = ACCURACY,
    champions: int = INITIAL_CHAMPION_LIST_SIZE,
) -> DataFrame:
    """Find up to ``k`` approximate neighbours per document from L2-normalized postings, excluding self-matches.

    Results retain the fraction ``accuracy`` of the exact results' total similarity, and of their matches above 0.5.

    Candidates come from champion lists: the highest-weighted documents for each search key.
    A document's keys are its terms plus combinations of its most common terms, because sharing several
    common terms, such as all genres, makes a strong match that no single term's list would surface.
    The top candidates are then rescored on their full vectors, in the task that generated them.
    The search width is tuned on the probe queries only, so the full search runs just once.

    In a large prose corpus, champion lists would have to grow with the corpus. Its common terms have low weights,
    though, so candidates are instead the documents that match best on rare terms.
    """
    term_stats = materialize(
        vectors.groupBy("term").agg(
            F.count("*").alias("count"), F.sum("weight").alias("total")
        )
    )
    probe_ids = broadcast(
        materialize(_sample_probe_queries(vectors.select("id").distinct()))
    )
    probes = materialize(vectors.join(probe_ids, "id"))
    exact = sparse.nearest(probes, vectors, k, skip_self=True)
    trial_params = []
    metrics = col("score"), (col("score") > 0.5 + kernels.TIE_MARGIN).cast("double")

    def search_rare_terms(width: int) -> DataFrame:
        trial_params.append((INITIAL_SLACK / width**0.5, 2 * k * width))
        return sparse.nearest_by_rare_terms(probes, vectors, k, *trial_params[-1])

    if _low_weight_terms_dominate(term_stats, champions * EXPANSION_FACTOR):
        _expand_until_accurate(search_rare_terms, exact, accuracy, *metrics)
        return materialize(
            sparse.nearest_by_rare_terms(vectors, vectors, k, *trial_params[-1])
        )

    ranked_terms = sort_array(
        collect_list(struct("count", "term", "weight")), asc=False
    )
    documents = lookup_join(vectors, term_stats.drop("total"), "term")
    documents = materialize(
        spread(documents, "id").groupBy("id").agg(ranked_terms.alias("terms"))
    )
    keys = materialize(documents.select("id", inline(_search_keys(col("terms")))))
    probe_keys = materialize(keys.join(probe_ids, "id"))

    def search_champion_lists(width: int) -> DataFrame:
        champion_lists = materialize(
            top_k(
                keys,
                [desc("weight"), xxhash64("id", "term")],
                champions * width,
                ["term"],
            )
        )
        trial_params.append((champion_lists, 2 * k * width))
        return sparse.nearest_by_keys(probes, vectors, k, probe_keys, *trial_params[-1])

    _expand_until_accurate(search_champion_lists, exact, accuracy, *metrics)
    return materialize(
        sparse.nearest_by_keys(vectors, vectors, k, keys, *trial_params[-1])
    )


def _low_weight_terms_dominate(term_stats: DataFrame, doc_freq_threshold: int) -> bool:
    """Return whether terms above the document frequency threshold yield most pairwise products and are low-weight."""
    is_common = (col("count") > doc_freq_threshold).cast("int")
    products = col("count") ** 2
    sums = term_stats.agg(
        F.sum(products),
        F.sum(is_common * products),
        F.sum(is_common * col("total") ** 2),
    )
    n_products, n_common, common_score = sums.fillna(0).first()
    return (
        2 * n_common > n_products
        and common_score < LOW_WEIGHT_PRODUCT_THRESHOLD * n_common
    )


def _sample_probe_queries(queries: DataFrame) -> DataFrame:
    return queries.orderBy(xxhash64("id", lit("probe")), "id").limit(N_PROBE_QUERIES)


def _expand_until_accurate(
    search: Callable[[int], DataFrame],
    exact: DataFrame,
    accuracy: float,
    *metrics: Column,
) -> DataFrame:
    """Widen the search until each summed metric reaches ``accuracy`` times its ``exact`` value, and return the matches.

    Metrics are expressions over a row's ``score`` and ``floor``, the lowest score in its query's exact results.
    """
    exact = materialize(exact)
    min_scores = broadcast(exact.groupBy("query_id").agg(F.min("score").alias("floor")))

    def collect_probe_metrics(results: DataFrame) -> np.ndarray:
        sums = (
            results.join(min_scores, "query_id")
            .groupBy("query_id")
            .agg(*map(F.sum, metrics))
        )
        return np.array(
            sorted(min_scores.drop("floor").join(sums, "query_id", "left").collect()),
            float,
        )

    exact_metrics = collect_probe_metrics(exact)
    for step in count():
        matches = materialize(search(EXPANSION_FACTOR**step))
        if not len(exact_metrics):
            return matches
        losses = (exact_metrics - np.nan_to_num(collect_probe_metrics(matches)))[:, 1:]
        loss_upper_bound = losses.mean(axis=0) + 2 * losses.std(axis=0) / np.sqrt(
            len(losses)
        )
        if (
            loss_upper_bound
            <= (1 - accuracy) * exact_metrics[:, 1:].mean(axis=0) + 1e-7
        ).all():
            return matches
        release(matches)


def _search_keys(terms: Column) -> Column:
    """Build hashed search keys and weights from a document's terms, given in descending document frequency.

    A hash collision can only add a candidate. A combination's weight is the L2 norm of its term weights.
    """

    def build_key(entries: Column) -> Column:
        squared_norm = aggregate(
            entries["weight"], lit(0.0), lambda acc, weight: acc + weight * weight
        )
        return struct(
            xxhash64(entries["term"]).alias("term"), sqrt(squared_norm).alias("weight")
        )

    index_combos = (
        c
        for size in range(2, COMBINED_TERMS + 1)
        for c in combinations(range(COMBINED_TERMS), size)
    )
    term_combos = (
        when(F.size(terms) > combo[-1], array(*(terms[i] for i in combo)))
        for combo in index_combos
    )
    single_terms = transform(terms, lambda entry: array(entry))
    return transform(
        concat(single_terms, array_compact(array(*term_combos))), build_key
    )


def dense_nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    excluded: DataFrame,
    accuracy: float = ACCURACY,
    delegates: int = N_REPRESENTATIVES,
    shortlist_length: int = INITIAL_SHORTLIST_SIZE,
) -> DataFrame:
    """Find each query's approximate top ``k`` matches in a corpus of ``id`` and ``vector`` rows.

    ``accuracy`` is the target recall: the fraction of matches that score high enough for the exact top ``k``.

    Exact shortlists are computed for a sample of ``delegates`` representative queries. Every query then scores
    only the shortlist of its nearest representative by cosine similarity. Queries with fewer than ``k`` candidates
    left after exclusions fall back to exact search, so no result is cut short. The shortlist length is tuned on the
    probe queries only, so the full search runs just once.
    """
    representatives = materialize(
        queries.orderBy(xxhash64("id"), "id").limit(delegates)
    )
    probes = materialize(_sample_probe_queries(queries))
    trial_lengths = []
    probe_exclusions = materialize(
        excluded.join(
            broadcast(probes.selectExpr("id AS query_id")), "query_id", "left_semi"
        )
    )

    def search(query_vectors: DataFrame, query_exclusions: DataFrame) -> DataFrame:
        if delegates * trial_lengths[-1] > MAX_SHORTLIST_ENTRIES:
            return dense.stored(
                dense.nearest(query_vectors, corpus, k, query_exclusions)
            )
        return _search_shortlists(
            query_vectors,
            corpus,
            k,
            query_exclusions,
            representatives,
            trial_lengths[-1],
        )

    def search_probes(width: int) -> DataFrame:
        trial_lengths.append(shortlist_length * width)
        return search(probes, probe_exclusions)

    is_hit = col("score") >= col("floor") - kernels.TIE_MARGIN
    _expand_until_accurate(
        search_probes,
        dense.nearest(probes, corpus, k, probe_exclusions),
        accuracy,
        is_hit.cast("double"),
    )
    return search(queries, excluded)


def _search_shortlists(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    excluded: DataFrame,
    representatives: DataFrame,
    shortlist_length: int,
) -> DataFrame:
    spark = queries.sparkSession
    candidates = dense.nearest(representatives, corpus, shortlist_length).toArrow()
    if not candidates.num_rows:
        return create_empty_table(spark, dense.MATCHES)

    # The candidate pool is the union of the shortlists, so it is bounded by their total size.
    candidate_ids = candidates.sort_by(
        [("query_id", "ascending"), ("match_id", "ascending")]
    )["match_id"].to_numpy()
    pool_ids, shortlists = np.unique(candidate_ids, return_inverse=True)
    pool_ids_df = broadcast(spark.createDataFrame(pa.table({"id": pool_ids})))
    pool_vectors = kernels.to_matrix(
        corpus.join(pool_ids_df, "id", "left_semi").toArrow().sort_by("id")["vector"]
    )
    ref_vectors = kernels.to_matrix(representatives.toArrow().sort_by("id")["vector"])
    index_bc = spark.sparkContext.broadcast(
        (ref_vectors, shortlists.reshape(len(ref_vectors), -1), pool_ids, pool_vectors)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernels.shortlist_matches(batch, *index_bc.value, k)

    search_input = dense.with_exclusions(
        queries, excluded.join(pool_ids_df.toDF("match_id"), "match_id", "left_semi")
    )
    matches = dense.stored(search_input.mapInArrow(search_partition, dense.MATCHES))
    matched_query_ids = matches.filter(col("rank") == 1).select(
        col("query_id").alias("id")
    )
    unmatched = materialize(queries.join(matched_query_ids, "id", "left_anti"))
    if unmatched.isEmpty():
        return matches
    unmatched_exclusions = lookup_join(
        excluded, unmatched.withColumnRenamed("id", "query_id"), "query_id", "left_semi"
    )
    return matches.unionByName(
        dense.stored(dense.nearest(unmatched, corpus, k, unmatched_exclusions))
    )
