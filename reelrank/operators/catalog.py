"""Catalog joins, title lookups and metadata feature extraction for content-based jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    transform,
)

from reelrank.functions.metadata import (
    director,
    metadata_soup,
    names,
    parse_entries,
    top_names,
)
from reelrank.operators.joins import fits_broadcast, lookup_join
from reelrank.sources.scratch import materialize

LIST_COLUMNS = {
    "cast": "cast_json",
    "crew": "crew_json",
    "keywords": "keywords_json",
    "genres": "genres_json",
}


def credited(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Filter the catalog to movies with credits. Only ``item_id`` is read from the credits table."""
    return catalog.join(credits.select("item_id"), "item_id", "left_semi")


def join_credits(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner join the catalog to deduplicated credits. Credits with the same ``item_id`` are assumed identical."""
    return catalog.join(credits.dropDuplicates(["item_id"]), "item_id")


def preview(movies: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` movies, ordered by id so the result is deterministic."""
    return movies.orderBy("item_id").limit(limit)


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` by joining on ``item_id``, dropping rows with no matching movie."""
    return lookup_join(df, movies.select("item_id", "title"), "item_id")


def attach_neighbor_titles(neighbors: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each neighbour's title to the nearest-neighbour results."""
    if not fits_broadcast(movies.select("item_id", "title")):
        # A salted join reads its input twice, so materialise it to avoid recomputing the neighbour search.
        neighbors = materialize(neighbors)
    return attach_titles(neighbors, movies).select(
        "query_id", "rank", "item_id", "title", "similarity"
    )


def requested_movies(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``query_id`` and ``title`` for movies whose title exactly matches a request."""
    titles = movies.select(col("item_id").alias("query_id"), "title").dropna()
    return lookup_join(titles, requests, "title", "left_semi")


def match_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Join requests to movies on title, returning one row per match with the movie id as ``query_id``."""
    return lookup_join(requests, requested_movies(movies, requests), "title")


def resolve_titles(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the sorted ``item_ids`` matching each request's title, and their count as ``n_matches``."""
    sorted_ids = sort_array(collect_list("query_id")).alias("item_ids")
    resolved = lookup_join(
        requests,
        requested_movies(movies, requests).groupBy("title").agg(sorted_ids),
        "title",
        "left",
    )
    matched_ids = coalesce("item_ids", array())
    return resolved.select(
        *requests.columns,
        size(matched_ids).alias("n_matches"),
        matched_ids.alias("item_ids"),
    )


def explode_list_entries(movies: DataFrame) -> DataFrame:
    """Explode the JSON list columns into one row per named entry, with its original 1-based position as ``entry_no``."""
    raw_lists = movies.select(
        "item_id", *(col(column).alias(name) for name, column in LIST_COLUMNS.items())
    )
    return (
        raw_lists.unpivot("item_id", list(LIST_COLUMNS), "list_name", "cell")
        .select(
            "item_id",
            "list_name",
            posexplode(parse_entries(col("cell"))).alias("place", "entry"),
        )
        .select(
            "item_id",
            "list_name",
            (col("place") + 1).alias("entry_no"),
            "entry.name",
            "entry.job",
        )
        .filter(col("name").isNotNull())
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie into one row per distinct ``genre``."""
    genres = array_distinct(names(parse_entries(col("genres_json"))))
    return movies.withColumn("genre", explode(genres))


def extract_features(movies: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Extract each movie's director and top cast members, keywords and genres."""
    parsed_lists = transform(
        array(*LIST_COLUMNS.values()),
        lambda raw_json: parse_entries(raw_json, fail_fast),
    )
    entries = {name: col("lists")[index] for index, name in enumerate(LIST_COLUMNS)}
    return movies.withColumn("lists", parsed_lists).select(
        "item_id",
        "title",
        top_names(entries["cast"]).alias("cast_names"),
        director(entries["crew"]).alias("director"),
        top_names(entries["keywords"]).alias("keywords"),
        top_names(entries["genres"]).alias("genres"),
    )


def build_metadata_soups(movies: DataFrame) -> DataFrame:
    """Concatenate each movie's metadata features into a single ``soup`` text column."""
    soup = metadata_soup(
        col("keywords"), col("cast_names"), col("director"), col("genres")
    )
    return extract_features(movies).select("item_id", soup.alias("soup"))
