"""Tests for the ALS model on edge-case tables with 64-bit IDs and hot keys."""

from __future__ import annotations

import pytest

from reelrank.operators import als
from reelrank.operators.als import AlsSettings, train_als
from reelrank.plans.inputs import Inputs
from reelrank.sources.models import load_model, save_model
from tests.brute_force import Factors
from tests.support import (
    assert_rows,
    read_finite_ratings,
    measured,
    collect_sorted_rows,
)

SETTINGS = AlsSettings(rank=3, iterations=3)


@pytest.fixture(scope="module")
def ratings(spark, odd_dir):
    return Inputs(spark, odd_dir).ratings()


@pytest.fixture(scope="module")
def model(ratings):
    return train_als(ratings, SETTINGS)


def test_user_factors_are_optimal(model, odd_dir):
    Factors(model.factors.toArrow()).assert_users_are_optimal(
        read_finite_ratings(odd_dir)
    )


def test_factors_are_independent_of_partitioning_and_join_strategy(
    model, ratings, no_broadcast
):
    assert_rows(
        train_als(ratings.repartition(5), SETTINGS).factors,
        collect_sorted_rows(model.factors),
        tolerance=1e-4,
    )


def test_resumed_training_matches_full_training(model, ratings):
    initial_model = train_als(ratings, AlsSettings(rank=3, iterations=1))
    assert_rows(
        initial_model.iterate(ratings).iterate(ratings).factors,
        collect_sorted_rows(model.factors),
        tolerance=1e-4,
    )


def test_supports_full_64_bit_id_range(ratings):
    hashed_ids_df = ratings.selectExpr(
        "xxhash64(user_id) AS user_id", "xxhash64(item_id) AS item_id", "rating"
    )
    Factors(
        train_als(hashed_ids_df, SETTINGS).factors.toArrow()
    ).assert_users_are_optimal(collect_sorted_rows(hashed_ids_df))


def test_hot_key_handling_preserves_factors_regardless_of_partitioning(
    model, ratings, monkeypatch, no_broadcast
):
    monkeypatch.setattr(als, "MAX_RATINGS_PER_ID", 250)
    for ratings_df in (ratings, ratings.repartition(5)):
        assert_rows(
            train_als(ratings_df, SETTINGS).factors,
            collect_sorted_rows(model.factors),
            tolerance=1e-4,
        )


def test_hot_key_handling_preserves_factors_in_full_multi_block_training(
    spark, sample_dir, monkeypatch
):
    ratings_df = Inputs(spark, sample_dir).ratings()
    settings = AlsSettings(blocks=3)
    expected_factors = collect_sorted_rows(train_als(ratings_df, settings).factors)
    monkeypatch.setattr(als, "MAX_RATINGS_PER_ID", 250)
    assert_rows(
        train_als(ratings_df, settings).factors, expected_factors, tolerance=1e-4
    )


def test_iterations_with_hot_key_do_not_reshuffle_ratings(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(als, "MAX_RATINGS_PER_ID", 5000)
    id_exprs = (
        "if(id % 7 = 0, 0, id % 301) AS user_id",
        "if(id % 5 = 0, 0, id % 199) AS item_id",
    )
    ratings_df = spark.range(60_000).selectExpr(
        *id_exprs, "double(pmod(hash(id), 5)) AS rating"
    )
    with measured(spark) as stats:
        factors = train_als(
            ratings_df, AlsSettings(rank=3, iterations=3, blocks=2)
        ).factors.toArrow()
    assert stats.shuffled_rows < ratings_df.count()
    Factors(factors).assert_users_are_optimal(collect_sorted_rows(ratings_df))


def test_user_factors_are_not_shuffled_for_hot_item(spark, monkeypatch):
    monkeypatch.setattr(als, "MAX_RATINGS_PER_ID", 20_000)
    id_exprs = "id div 3 AS user_id", "if(id % 2 = 0, 0, id % 14) AS item_id"
    ratings_df = spark.range(60_000).selectExpr(
        *id_exprs, "1 + pmod(hash(id), 400) / 100 AS rating"
    )
    shuffled_bytes = []
    for iterations in (1, 3):
        with measured(spark) as stats:
            factors = train_als(
                ratings_df, AlsSettings(rank=3, iterations=iterations, blocks=2)
            ).factors.toArrow()
        shuffled_bytes.append(stats.shuffled_bytes)
    assert shuffled_bytes[1] - shuffled_bytes[0] < 20_000
    Factors(factors).assert_users_are_optimal(collect_sorted_rows(ratings_df))


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    save_model(model, f"{tmp_path}/model")
    loaded_model = load_model(spark, f"{tmp_path}/model")
    assert loaded_model.settings == SETTINGS
    assert_rows(loaded_model.factors, collect_sorted_rows(model.factors), tolerance=0)
    with pytest.raises(FileExistsError):
        save_model(model, f"{tmp_path}/model")
