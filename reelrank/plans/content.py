"""Content-based recommendation jobs using plot overviews and movie metadata."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.concurrency import run_concurrently, map_concurrently
from reelrank.operators.catalog import (
    attach_titles,
    match_requests,
    requested_movies,
    attach_neighbor_titles,
)
from reelrank.operators.evaluation import neighbor_hit_rates
from reelrank.operators.joins import lookup_join, union_all
from reelrank.operators.ratings import append_ratings, liked_pairs
from reelrank.operators.search.approximate import ACCURACY
from reelrank.operators.similarity import INDEX_BUILDERS, PlotTfidfModel, blend_indexes
from reelrank.plans.inputs import Inputs
from reelrank.sources.exports import parse_catalog
from reelrank.sources.ingest import get_latest_records
from reelrank.sources.scratch import materialize, new_scratch_path
from reelrank.sources.store import load_or_build_table
from reelrank.sources.tables import create_local_table


def similar_to_titles(
    spark: SparkSession,
    data_dir: str,
    titles: Sequence[str],
    by: str = "overview",
    output_dir: str | None = None,
) -> DataFrame:
    """Return the 10 nearest neighbors of each movie matching ``titles``, by ``overview`` or ``metadata``.

    If ``output_dir`` is set, results come from the same persisted tables that ``lookup_stored_neighbors`` uses.
    """
    inputs = Inputs(spark, data_dir)
    requests = create_local_table(spark, zip(titles), "title string")
    if output_dir:
        movies = _load_or_build_titles(inputs, output_dir)
        neighbors = _load_or_build_neighbors(inputs, output_dir, by).join(
            requested_movies(movies, requests), "query_id", "left_semi"
        )
    else:
        movies = inputs.corpus
        neighbors = inputs.index(by).neighbors(requested_movies(movies, requests))
    return attach_neighbor_titles(neighbors, movies).orderBy("query_id", "rank")


def lookup_stored_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up plot and metadata neighbors for each title request in persisted tables, building them on first use."""
    inputs = Inputs(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark)
    titles = _load_or_build_titles(inputs, base_dir)
    neighbors = _union_neighbor_kinds(
        spark, partial(_load_or_build_neighbors, inputs, base_dir)
    )
    requests = materialize(
        match_requests(inputs.table("title_requests"), titles).select(
            "request_id", "query_id"
        )
    )
    results = attach_titles(
        neighbors.join(requests.select("query_id").distinct(), "query_id", "left_semi"),
        titles,
    )
    columns = (
        "request_id",
        "neighbors_by",
        "query_id",
        "rank",
        "item_id",
        "title",
        "similarity",
    )
    return lookup_join(requests, results, "query_id").select(*columns)


def _load_or_build_titles(inputs: Inputs, folder: str) -> DataFrame:
    return load_or_build_table(
        inputs.spark,
        f"{folder}/titles",
        lambda: inputs.corpus.select("item_id", "title"),
    )


def _load_or_build_neighbors(inputs: Inputs, folder: str, by: str) -> DataFrame:
    return load_or_build_table(
        inputs.spark, f"{folder}/{by}", lambda: inputs.index(by).neighbors()
    )


def _union_neighbor_kinds(
    spark: SparkSession, build: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the ``overview`` and ``metadata`` results, labeled by a ``neighbors_by`` column."""
    return union_all(
        map_concurrently(
            spark,
            lambda by: build(by).select(lit(by).alias("neighbors_by"), "*"),
            INDEX_BUILDERS,
        )
    )


def content_neighbor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-movie hit rate of both content recommenders.

    Of the users who liked a movie, the hit rate is the fraction who also liked at least one of its neighbors.
    """
    inputs = Inputs(spark, data_dir)
    likes = materialize(liked_pairs(inputs.ratings()))
    return _union_neighbor_kinds(
        spark,
        lambda by: neighbor_hit_rates(
            inputs.index(by).neighbors(), inputs.corpus, likes
        ),
    )


def similar_by_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each requested title by plot similarity."""
    inputs = Inputs(spark, data_dir)
    return attach_neighbor_titles(
        inputs.plot_index().neighbors(inputs.requested()), inputs.table("movie_catalog")
    )


def similar_by_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each requested title by keywords, cast, director and genres."""
    inputs = Inputs(spark, data_dir)
    return attach_neighbor_titles(
        inputs.metadata_index().neighbors(inputs.requested()),
        inputs.table("movie_catalog"),
    )


def blended_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each requested title by the mean of plot and metadata similarity."""
    inputs = Inputs(spark, data_dir)
    return blend_indexes(
        *run_concurrently(spark, inputs.plot_index, inputs.metadata_index)
    ).neighbors(inputs.requested())


def overview_neighbors_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist every movie's exact 10 nearest neighbors by plot, so requests can be served by lookup."""
    return load_or_build_table(
        spark,
        output_dir or new_scratch_path(spark),
        lambda: Inputs(spark, data_dir).plot_index().neighbors(),
    )


def metadata_neighbors_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist every movie's exact 10 nearest neighbors by keywords, cast, director and genres."""
    inputs = Inputs(spark, data_dir)
    return load_or_build_table(
        spark,
        output_dir or new_scratch_path(spark),
        lambda: inputs.metadata_index().neighbors(),
    )


def approx_overview_neighbors(
    spark: SparkSession, data_dir: str, accuracy: float = ACCURACY
) -> DataFrame:
    """Return every movie's approximate nearest neighbors by plot, for catalogs too large for exact search."""
    return Inputs(spark, data_dir).plot_index().approximate_neighbors(accuracy=accuracy)


def approx_metadata_neighbors(
    spark: SparkSession, data_dir: str, accuracy: float = ACCURACY
) -> DataFrame:
    """Return every movie's approximate nearest neighbors by metadata, for catalogs too large for exact search."""
    return (
        Inputs(spark, data_dir)
        .metadata_index()
        .approximate_neighbors(accuracy=accuracy)
    )


def overview_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie pairs with high plot similarity. ``same_title`` helps distinguish remakes from sequels."""
    inputs = Inputs(spark, data_dir)
    titles = inputs.table("movie_catalog").select("item_id", "title")
    pairs = materialize(inputs.plot_index().similar_pairs())
    with_titles = lookup_join(pairs, titles.toDF("item_a", "title_a"), "item_a")
    with_titles = lookup_join(
        with_titles, titles.toDF("item_b", "title_b"), "item_b", like=pairs
    )
    return with_titles.select(
        *pairs.columns,
        (col("title_a") == col("title_b")).eqNullSafe(True).alias("same_title"),
    )


def similar_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the plot similarity graph, so recommendations can be deduplicated by series."""
    return Inputs(spark, data_dir).plot_index().groups()


def explain_overview_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shared term's contribution to the similarity between a requested movie and its top plot match."""
    inputs = Inputs(spark, data_dir)
    return inputs.plot_index().explain_best_matches(inputs.requested())


def because_you_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unrated movies by plot similarity to each user's recent likes. Requires no model training."""
    inputs = Inputs(spark, data_dir)
    new_ratings = inputs.new_ratings()
    return inputs.plot_index().closest_to_liked(
        liked_pairs(new_ratings), append_ratings(inputs.ratings(), new_ratings)
    )


def neighbors_for_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog neighbors for exported movies not yet in the catalog, without refitting the TF-IDF weights."""
    inputs = Inputs(spark, data_dir)
    exported = get_latest_records(
        parse_catalog(inputs.export_files("catalog")), "item_id"
    )
    new_movies = exported.join(
        inputs.table("movie_catalog").select("item_id"), "item_id", "left_anti"
    )
    return PlotTfidfModel(
        inputs.corpus, inputs.table("stop_words")
    ).neighbors_of_newcomers(new_movies)
