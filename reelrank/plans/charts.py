"""Non-personalized movie charts, both global and per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelrank.operators import charts
from reelrank.operators.catalog import attach_titles, explode_genres
from reelrank.operators.ranking import score_desc_order, top_k, with_row_numbers
from reelrank.operators.ratings import latest_per_pair
from reelrank.plans.inputs import Inputs
from reelrank.sources.scratch import materialize


def top_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by weighted rating, among those at or above the 90th percentile of vote count."""
    chart = charts.top_chart(Inputs(spark, data_dir).corpus)
    return chart.select(
        "rank", "item_id", "title", "vote_count", "vote_average", "score"
    )


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 6 movies by popularity."""
    return charts.trending(Inputs(spark, data_dir).corpus).select(
        "rank", "item_id", "title", "popularity"
    )


def chart_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart's mean vote and minimum vote count, with the total and qualifying movie counts."""
    movies = Inputs(spark, data_dir).corpus
    mean_vote, min_votes = (
        lit(value).cast("double") for value in charts.compute_thresholds(movies).first()
    )
    return movies.agg(
        count("*").alias("n_movies"),
        mean_vote.alias("mean_vote"),
        min_votes.alias("min_votes"),
        count_if(col("vote_count") >= min_votes).alias("n_qualified"),
    )


def weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every qualifying movie with its weighted score and rank."""
    movies = Inputs(spark, data_dir).corpus
    scored = charts.qualified_movies(movies, charts.compute_thresholds(movies))
    ranking = with_row_numbers(
        scored.select("item_id", "title", "vote_count", "score"),
        score_desc_order("score"),
    )
    return ranking.withColumnRenamed("position", "rank")


def approx_top_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies using an approximate percentile as the vote threshold, reported as ``min_votes``."""
    movies = Inputs(spark, data_dir).corpus
    scored = charts.qualified_movies(movies, charts.approximate_thresholds(movies))
    chart = top_k(scored, score_desc_order("score"), charts.CHART_LENGTH)
    return chart.select("rank", "item_id", "title", "vote_count", "score", "min_votes")


def genre_top_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per genre, scored with that genre's mean vote and vote threshold."""
    movies = explode_genres(Inputs(spark, data_dir).corpus)
    votes = materialize(
        movies.select("genre", "item_id", "title", "vote_count", "vote_average")
    )
    return charts.top_chart(votes, ["genre"]).select(
        "genre", "rank", "item_id", "title", "vote_count", "score"
    )


def ratings_top_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies from the rating log, counting only the latest rating per user and movie."""
    inputs = Inputs(spark, data_dir)
    votes = charts.count_votes(latest_per_pair(inputs.ratings()))
    chart = charts.top_chart(
        materialize(votes.join(inputs.table("movies").drop("genres"), "item_id"))
    )
    return chart.select(
        "rank", "item_id", "title", "vote_count", "vote_average", "score"
    )


def demographic_top_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per gender and age segment, based on ratings from that segment's users."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    votes = materialize(
        charts.segment_votes(inputs.ratings(), inputs.table("user_profiles"), movies)
    )
    return attach_titles(
        charts.top_chart(votes, charts.SEGMENT_COLUMNS), movies
    ).select(
        *charts.SEGMENT_COLUMNS,
        "rank",
        "item_id",
        "title",
        col("vote_count").alias("n_ratings"),
        col("vote_average").alias("mean_rating"),
        "score",
    )
