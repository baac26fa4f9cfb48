"""Per-movie rating counts and sums, updated incrementally for each batch without rereading earlier ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelrank.operators.ratings import MIN_RATINGS

SCHEMA = "item_id bigint, n_before bigint, n_ratings bigint, total double, supported_in_batch int"


def start(ratings: DataFrame) -> DataFrame:
    """Initialize the statistics from historical finite ratings, recording the baseline count as ``n_before``."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_before"),
        count("*").alias("n_ratings"),
        F.sum("rating").alias("total"),
        lit(None).cast("int").alias("supported_in_batch"),
    )


def update_stats(
    stats: DataFrame, batch: DataFrame, batch_id: int, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return updated statistics for the movies in a batch, marking those that first reach ``min_ratings`` in it."""
    batch_stats = batch.groupBy("item_id").agg(
        count("*").alias("n_added"), F.sum("rating").alias("total_added")
    )
    joined = batch_stats.join(stats, "item_id", "left").fillna(
        {"n_before": 0, "n_ratings": 0, "total": 0.0}
    )
    updated_count = col("n_ratings") + col("n_added")
    crosses_threshold = (col("n_ratings") < min_ratings) & (
        updated_count >= min_ratings
    )
    return joined.select(
        "item_id",
        "n_before",
        updated_count.alias("n_ratings"),
        (col("total") + col("total_added")).alias("total"),
        when(crosses_threshold, batch_id)
        .otherwise(col("supported_in_batch"))
        .alias("supported_in_batch"),
    )


def finalize_stats(stats: DataFrame) -> DataFrame:
    """Replace the running ``total`` with ``mean_rating``."""
    return stats.withColumn("total", col("total") / col("n_ratings")).withColumnRenamed(
        "total", "mean_rating"
    )
