"""Preparing and summarising rating logs: rows of ``user_id``, ``item_id``, ``rating`` and often ``ts``.

Logs are not deduplicated: duplicate rows count. Ratings are never clipped or rescaled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    row_number,
    struct,
    try_divide,
)

from reelrank.functions.numbers import hash_bucket, is_finite
from reelrank.functions.text import pipe_separated
from reelrank.operators.joins import SaltPlan, lookup_join, repartition_if_small
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import create_local_table

USER_ITEM_KEYS = ["user_id", "item_id"]
RATING_COLUMNS = [*USER_ITEM_KEYS, "rating"]
RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
# Target number of ratings per task when aggregating by user and genre.
RATINGS_PER_TASK = 500_000

# A movie needs this many ratings before it is recommended.
MIN_RATINGS = 25
# A user likes a movie when they give it at least this rating.
MIN_LIKED_RATING = 4.0


@dataclass(frozen=True)
class Split:
    """A deterministic split of ratings into named sets, in proportion to the integer weights in ``shares``.

    Assignment depends only on the seed, user and movie. All rows of a user-item pair therefore land in
    the same set, and assignments are stable when the log grows or its storage layout changes.
    """

    seed: int
    shares: Mapping[str, int]

    def label(self) -> Column:
        """Return a column with the name of the set that each row is assigned to."""
        names = [name for name, weight in self.shares.items() for _ in range(weight)]
        return lit(names)[
            hash_bucket(self.seed, USER_ITEM_KEYS, len(names)).cast("int")
        ]

    def labelled(self, ratings: DataFrame) -> DataFrame:
        """Materialize the ratings partitioned by a new ``set`` column, so reads skip hashing and prune partitions."""
        return materialize(
            repartition_if_small(ratings.select(*RATING_COLUMNS)).withColumn(
                "set", self.label()
            ),
            ["set"],
        )

    def apply(self, ratings: DataFrame) -> dict[str, DataFrame]:
        """Split the ratings into one DataFrame per set, keyed by name."""
        labelled = self.labelled(ratings)
        return {
            name: labelled.filter(col("set") == name).drop("set")
            for name in self.shares
        }


TUNING_SPLIT = Split(seed=2, shares={"train": 6, "validation": 2, "test": 2})
HOLDOUT_SPLIT = Split(seed=0, shares={"train": 8, "test": 2})


def finite_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows whose rating is null, NaN or infinite."""
    return ratings.filter(is_finite(col("rating")))


def inline_ratings(
    spark: SparkSession, user_id: int, ratings: Mapping[int, float]
) -> DataFrame:
    """Create a ratings DataFrame from one user's ``{item_id: rating}`` mapping."""
    rows = [(user_id, item_id, float(rating)) for item_id, rating in ratings.items()]
    return create_local_table(spark, rows, RATINGS_SCHEMA)


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Union two rating logs, dropping timestamps. No rows are overwritten or deduplicated."""
    return ratings.select(*RATING_COLUMNS).unionByName(
        new_ratings.select(*RATING_COLUMNS)
    )


def sample_users(ratings: DataFrame, n_buckets: int = 10, seed: int = 2) -> DataFrame:
    """Return all ratings for a deterministic sample of about one in ``n_buckets`` users."""
    return ratings.filter(hash_bucket(seed, ["user_id"], n_buckets) == 0)


def liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs with any rating of at least ``MIN_LIKED_RATING``."""
    return (
        ratings.filter(col("rating") >= MIN_LIKED_RATING)
        .select(*USER_ITEM_KEYS)
        .distinct()
    )


def mean_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` for each user-item pair."""
    return ratings.groupBy(*USER_ITEM_KEYS).agg(avg("rating").alias("rating"))


def latest_per_pair(ratings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest ``rating`` and ``ts`` for each user-item pair, plus any extra ``aggregates``.

    Null timestamps are treated as oldest, and ties go to the higher rating.
    """
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    latest = ratings.groupBy(*USER_ITEM_KEYS).agg(
        F.max(struct("ts", "rating")).alias("latest"), *extra_aggs
    )
    return latest.select(*USER_ITEM_KEYS, "latest.rating", "latest.ts", *aggregates)


def item_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per movie."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )


def has_min_ratings(min_ratings: int = MIN_RATINGS) -> Column:
    """Return a predicate for movies whose ``n_ratings`` is high enough to be recommended."""
    return col("n_ratings") >= min_ratings


def movies_with_min_ratings(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return rating statistics and ``title`` for the entries in ``movies`` with at least ``min_ratings`` ratings."""
    stats = item_stats(ratings).filter(has_min_ratings(min_ratings))
    return stats.join(movies.select("item_id", "title"), "item_id")


def estimate_distinct_users(ratings: DataFrame) -> DataFrame:
    """Compute the exact ``n_ratings`` and approximate distinct user count, ``approx_users``, per movie.

    The HyperLogLog sketch is nearly exact at low cardinality. It is capped at 16 KiB, where its standard
    error is 0.8%.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", 14))
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"), least(estimate, count("*")).alias("approx_users")
    )


def matrix_summary(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a single-row summary of the size and density of a raw log's user-item matrix."""
    pairs = (
        finite_ratings(raw_ratings)
        .groupBy(*USER_ITEM_KEYS)
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    pairs = materialize(pairs)
    summary = pairs.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_ratings"),
        count("*").alias("n_pairs"),
        try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
    ).select(
        raw_ratings.agg(count("*")).scalar().alias("n_rows"),
        movies.agg(count("*")).scalar().alias("n_listed_movies"),
        "n_ratings",
        pairs.select("user_id").distinct().agg(count("*")).scalar().alias("n_users"),
        pairs.select("item_id")
        .distinct()
        .agg(count("*"))
        .scalar()
        .alias("n_rated_movies"),
        "n_pairs",
        "mean_rating",
    )
    n_cells = col("n_users").cast("double") * col("n_rated_movies")
    return summary.withColumn("density", try_divide(col("n_pairs"), n_cells))


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``n_ratings``, ``mean_rating`` and ``is_favorite`` per user and genre, plus the overall ``user_mean``."""
    genres = movies.select("item_id", pipe_separated(col("genres")).alias("genres"))
    # Every rating also counts under a null genre, which yields the user's mean in the same pass.
    genres_with_total = array_append(
        coalesce("genres", array()), lit(None).cast("string")
    )
    # Repartition first: input splits have few ratings per user and genre, so map-side aggregation would waste memory.
    salt_plan = SaltPlan(ratings, ["user_id"])
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(cores, ratings.count() // RATINGS_PER_TASK + 1)
    genre_stats = (
        salt_plan.deal(
            lookup_join(ratings.select(*RATING_COLUMNS), genres, "item_id", "left")
        )
        .repartition(n_partitions, *salt_plan.key)
        .select("user_id", "rating", explode(genres_with_total).alias("genre"))
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
    )
    total_first_window = Window.partitionBy("user_id").orderBy(
        desc("n_ratings"), asc_nulls_first("genre")
    )
    return genre_stats.select(
        "*",
        first("mean_rating").over(total_first_window).alias("user_mean"),
        (row_number().over(total_first_window) == 2).alias("is_favorite"),
    ).filter(col("genre").isNotNull())
