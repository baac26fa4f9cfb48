"""Top-k charts ranked by weighted rating, computed from ``item_id``, ``vote_count`` and ``vote_average``.

An unweighted mean would favour movies with only a few high ratings. Movies must therefore meet a
vote count threshold, and each movie's mean is shrunk towards the mean across all movies. When
grouping columns are given, charts and thresholds are computed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc_nulls_last,
    lit,
    percentile,
    percentile_approx,
    try_divide,
)

from reelrank.functions.numbers import finite_or_null, weighted_rating
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import score_desc_order, top_k

VOTE_QUANTILE = 0.9
CHART_LENGTH = 10
TRENDING_LENGTH = 6
SEGMENT_COLUMNS = ["gender", "age"]


def compute_thresholds(
    movies: DataFrame, group_cols: Sequence[str] = (), quantile: float = VOTE_QUANTILE
) -> DataFrame:
    """Compute ``mean_vote`` and ``min_votes``, the exact interpolated quantile of the vote counts.

    The quantile is computed from a histogram of vote counts. V total votes yield at most sqrt(2V) + 1
    distinct counts, so the histogram stays small regardless of the number of movies.
    """
    average = finite_or_null(col("vote_average"))
    histogram = movies.groupBy(*group_cols, "vote_count").agg(
        count("*").alias("n_movies"),
        F.sum(average).alias("total"),
        count(average).alias("n_averages"),
    )
    return histogram.groupBy(*group_cols).agg(
        try_divide(F.sum("total"), F.sum("n_averages")).alias("mean_vote"),
        percentile("vote_count", quantile, col("n_movies")).alias("min_votes"),
    )


def approximate_thresholds(
    movies: DataFrame, quantile: float = VOTE_QUANTILE
) -> DataFrame:
    """Estimate the thresholds in one pass using a fixed-size quantile sketch with at most 0.01% rank error."""
    return movies.agg(
        avg(finite_or_null(col("vote_average"))).alias("mean_vote"),
        percentile_approx("vote_count", quantile, 10_000).alias("min_votes"),
    )


def qualified_movies(
    movies: DataFrame, thresholds: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter to movies with at least ``min_votes`` votes, adding the threshold columns and a weighted ``score``."""
    if group_cols:
        movies = lookup_join(movies, thresholds, group_cols)
    else:
        # Inline the threshold as a literal so predicate pushdown can skip entire row groups.
        row = thresholds.first()
        movies = movies.withColumns(
            {name: lit(row[name]).cast(dtype) for name, dtype in thresholds.dtypes}
        )
    votes = col("vote_count")
    average = finite_or_null(col("vote_average"))
    score = weighted_rating(
        votes, average, col("min_votes").cast("double"), col("mean_vote")
    )
    return movies.filter(votes >= ceil("min_votes")).withColumns(
        {"vote_average": average, "score": score}
    )


def top_chart(
    movies: DataFrame,
    group_cols: Sequence[str] = (),
    quantile: float = VOTE_QUANTILE,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` qualified movies with their ``score`` and ``rank``."""
    scored = qualified_movies(
        movies, compute_thresholds(movies, group_cols, quantile), group_cols
    )
    return top_k(scored, score_desc_order("score"), k, group_cols)


def trending(movies: DataFrame, k: int = TRENDING_LENGTH) -> DataFrame:
    """Return the top ``k`` movies by ``popularity`` with their ``rank``, regardless of votes."""
    movies = movies.withColumn("popularity", finite_or_null(col("popularity")))
    return top_k(movies, [desc_nulls_last("popularity"), "item_id"], k)


def count_votes(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ratings into ``vote_count`` and ``vote_average`` per group and movie, one vote per rating."""
    return ratings.groupBy(*group_cols, "item_id").agg(
        count("*").alias("vote_count"), avg("rating").alias("vote_average")
    )


def user_segments(profiles: DataFrame) -> DataFrame:
    """Return each user's gender and age band, dropping users who are missing either."""
    return profiles.select("user_id", *SEGMENT_COLUMNS).dropna()


def segment_votes(
    ratings: DataFrame, profiles: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate votes by gender and age band for each movie in ``movies``."""
    votes = count_votes(
        lookup_join(ratings, user_segments(profiles), "user_id"), SEGMENT_COLUMNS
    )
    return votes.join(movies.select("item_id"), "item_id", "left_semi")
