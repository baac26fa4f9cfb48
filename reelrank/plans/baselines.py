"""Baseline predictions and recommendations, used as a fallback and a benchmark for factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.concurrency import map_concurrently
from reelrank.operators.baselines import compare_mean_predictors, fit_biases
from reelrank.operators.evaluation import RankingTest
from reelrank.operators.joins import union_all
from reelrank.operators.ranking import score_desc_order, with_row_numbers
from reelrank.operators.ratings import (
    HOLDOUT_SPLIT,
    TUNING_SPLIT,
    append_ratings,
    has_min_ratings,
    item_stats,
)
from reelrank.operators.recommend import LIST_LENGTH
from reelrank.operators.unseen import top_k_unseen
from reelrank.plans.inputs import Inputs


def baseline_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation errors of three mean predictors. A trained model must beat the best of them."""
    splits = TUNING_SPLIT.apply(Inputs(spark, data_dir).ratings())
    return compare_mean_predictors(splits["train"], splits["validation"])


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie rating biases, each adjusted for the other."""
    return fit_biases(Inputs(spark, data_dir).ratings())


def best_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 25 unrated movies by mean rating, among movies with enough ratings."""
    inputs = Inputs(spark, data_dir)
    ranking = with_row_numbers(inputs.candidates(), score_desc_order("mean_rating"))
    ratings = append_ratings(inputs.ratings(), inputs.new_ratings())
    recs = top_k_unseen(
        ratings.select("user_id").distinct(), ranking, ratings, LIST_LENGTH
    )
    return recs.select(
        "user_id", "rank", "item_id", "title", "mean_rating", "n_ratings"
    )


def baseline_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the most-rated and best-rated top-25 baselines against the held-out movies that users liked."""
    splits = HOLDOUT_SPLIT.apply(Inputs(spark, data_dir).ratings())
    evaluator = RankingTest(splits["train"], splits["test"])
    candidates = item_stats(splits["train"]).filter(has_min_ratings())
    sort_orders = {
        "most_rated": score_desc_order("n_ratings"),
        "best_mean": score_desc_order("mean_rating"),
    }

    def evaluate_strategy(strategy: str) -> DataFrame:
        recs = top_k_unseen(
            evaluator.users,
            with_row_numbers(candidates, sort_orders[strategy]),
            splits["train"],
            LIST_LENGTH,
        )
        return evaluator.summary(recs, LIST_LENGTH).select(
            lit(strategy).alias("strategy"), "*"
        )

    return union_all(map_concurrently(spark, evaluate_strategy, sort_orders))
