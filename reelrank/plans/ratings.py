"""Rating statistics, data quality checks and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators import ratings
from reelrank.operators.audit import audit_rating_log
from reelrank.operators.joins import union_all
from reelrank.plans.inputs import Inputs
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.store import load_or_build_table


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean, and whether it has enough ratings to be recommended."""
    return ratings.item_stats(Inputs(spark, data_dir).ratings()).withColumn(
        "supported", ratings.has_min_ratings()
    )


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and density of the user-item matrix used for training."""
    inputs = Inputs(spark, data_dir)
    return ratings.matrix_summary(inputs.table("ratings"), inputs.table("movies"))


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and approximate distinct user count. A large gap indicates repeat ratings."""
    inputs = Inputs(spark, data_dir)
    return ratings.estimate_distinct_users(
        ratings.append_ratings(inputs.ratings(), inputs.new_ratings())
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user and genre."""
    inputs = Inputs(spark, data_dir)
    return ratings.genre_profiles(inputs.ratings(), inputs.table("movies"))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, off-scale, duplicate and unmatched ratings in the historical data and incremental batches."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    profiles = inputs.table("user_profiles")
    return union_all(
        audit_rating_log(inputs.table(source), movies, profiles).select(
            lit(source).alias("source"), "*"
        )
        for source in ("ratings", "new_ratings")
    )


def sample_tuning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings from a deterministic 10% sample of users, for hyperparameter tuning."""
    return ratings.sample_users(Inputs(spark, data_dir).table("ratings"))


def split_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist ratings partitioned by tuning (60/20/20) and holdout (80/20) split, so each can be read separately."""
    split_columns = {
        "tuning_set": ratings.TUNING_SPLIT.label(),
        "holdout_set": ratings.HOLDOUT_SPLIT.label(),
    }
    raw_ratings = (
        Inputs(spark, data_dir).table("ratings").select(*ratings.RATING_COLUMNS)
    )
    return load_or_build_table(
        spark,
        output_dir or new_scratch_path(spark),
        lambda: raw_ratings.withColumns(split_columns),
        list(split_columns),
    )
