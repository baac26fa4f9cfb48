"""Baseline predictors for benchmarking trained models. All require finite ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
)

from reelrank.functions.numbers import rank_key, rmse
from reelrank.operators.joins import SaltPlan, lookup_join, spread
from reelrank.operators.ratings import USER_ITEM_KEYS
from reelrank.sources.scratch import materialize

MEAN_PREDICTORS = ("global_mean", "movie_mean", "user_mean")
# Iterations between bias checkpoints, which keep query plans and lineage short.
CHECKPOINT_INTERVAL = 3


def compare_mean_predictors(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Compute the validation RMSE of the global, movie and user mean predictors, and flag the best.

    All are evaluated on the same rows: those whose user and movie both appear in the training set.
    """
    movie_means = train.groupBy("item_id").agg(avg("rating").alias("movie_mean"))
    user_means = train.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    scored = lookup_join(
        lookup_join(validation, user_means, "user_id", "left"),
        movie_means,
        "item_id",
        "left",
        like=validation,
    )
    scored = scored.withColumn("global_mean", train.agg(avg("rating")).scalar())
    is_warm = col("movie_mean").isNotNull() & col("user_mean").isNotNull()
    rmse_exprs = (
        rmse(col("rating"), when(is_warm, col(name))) for name in MEAN_PREDICTORS
    )
    metrics = scored.agg(
        count_if(is_warm).alias("n_scored"),
        count_if(~is_warm).alias("n_cold"),
        array(*rmse_exprs).alias("errors"),
    )

    rank_keys = transform("errors", rank_key)
    best_index = array_position(rank_keys, array_min(rank_keys)) - 1
    return metrics.select("*", posexplode("errors").alias("place", "rmse")).select(
        lit(list(MEAN_PREDICTORS))[col("place")].alias("model"),
        "n_scored",
        "n_cold",
        "rmse",
        col("place").eqNullSafe(best_index).alias("is_best"),
    )


def fit_biases(ratings: DataFrame, iterations: int = 10, reg: float = 0.1) -> DataFrame:
    """Fit user and movie biases relative to the global mean, each controlling for the other.

    Biases start at zero. Each iteration sets the movie biases, then the user biases, to their regularised
    mean residuals. Returns ``side``, ``id``, ``n_ratings`` and ``adjusted_mean`` (global mean plus bias).
    Ratings are partitioned once per side and cached, so iterations shuffle only the biases.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    pairs = materialize(
        ratings.groupBy(*USER_ITEM_KEYS).agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    global_mean = pairs.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    by_user = _PartitionedPairs(pairs, "user_id", "item_id")
    by_movie = _PartitionedPairs(pairs, "item_id", "user_id")

    def update_biases(pairs_with_bias: DataFrame) -> DataFrame:
        residual = F.sum(col("total") - col("n") * (global_mean + col("bias")))
        bias = residual / ((1 + reg) * F.sum("n"))
        return pairs_with_bias.groupBy(col("partner").alias("id")).agg(
            F.sum("n").alias("n_ratings"), bias.alias("bias")
        )

    try:
        movie_biases = update_biases(by_user.rows.withColumn("bias", lit(0.0)))
        for remaining in reversed(range(iterations - 1)):
            user_biases = update_biases(by_movie.with_bias(movie_biases))
            movie_biases = update_biases(by_user.with_bias(user_biases))
            if remaining % CHECKPOINT_INTERVAL == 0:
                movie_biases = materialize(movie_biases)
        user_biases = materialize(update_biases(by_movie.with_bias(movie_biases)))
    finally:
        by_user.rows.unpersist()
        by_movie.rows.unpersist()
    biases = user_biases.withColumn("side", lit("user")).unionByName(
        movie_biases.withColumn("side", lit("movie"))
    )
    return biases.select(
        "side", "id", "n_ratings", (global_mean + col("bias")).alias("adjusted_mean")
    )


class _PartitionedPairs:
    """Cached user-item pairs, partitioned by the salted join key for one side's biases."""

    def __init__(self, pairs: DataFrame, id_column: str, other_id_column: str):
        keyed_pairs = pairs.select(
            col(id_column).alias("id"),
            col(other_id_column).alias("partner"),
            "n",
            "total",
        )
        self._lanes = SaltPlan(keyed_pairs, ["id"])
        self.rows = spread(self._lanes.deal(keyed_pairs), *self._lanes.key).persist()

    def with_bias(self, biases: DataFrame) -> DataFrame:
        return self.rows.join(
            self._lanes.repeat(biases.select("id", "bias")).hint("shuffle_hash"),
            self._lanes.key,
        )
