"""Tests for the rating operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from reelrank.operators import baselines, charts, unseen
from reelrank.operators.ratings import (
    TUNING_SPLIT,
    estimate_distinct_users,
    genre_profiles,
    movies_with_min_ratings,
)
from reelrank.plans import baselines_sql
from reelrank.plans.charts import approx_top_chart
from reelrank.plans.inputs import Inputs
from reelrank.plans.ratings import approx_movie_audience, split_ratings
from reelrank.sources.tables import SCHEMAS, create_local_table
from tests.support import (
    assert_rows,
    assert_same_table,
    measured,
    collect_sorted_rows,
    run_sql,
    settings,
)


def test_top_chart_matches_hand_computed_values(spark):
    votes = [(1, 0, 0.0), (2, 3, 9.0), (3, 40, 7.0), (4, 100, 6.0), (5, 200, 8.0)]
    movies = create_local_table(
        spark, votes, "item_id bigint, vote_count bigint, vote_average double"
    )
    assert_rows(
        charts.top_chart(movies).select("item_id", "mean_vote", "min_votes", "score"),
        [(5, 6.0, 160.0, 64 / 9)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approximate_chart_is_exact_given_its_threshold(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    chart = approx_top_chart(spark, data_dir).toArrow()
    (threshold,) = set(chart["min_votes"].to_pylist())
    corpus = "movie_catalog SEMI JOIN movie_credits USING (item_id)"
    counts = run_sql(
        f"SELECT vote_count FROM {corpus} WHERE vote_count >= 0 ORDER BY 1", data_dir
    )[0].to_pylist()
    assert threshold in [
        count
        for rank, count in enumerate(counts, 1)
        if abs(rank - 0.9 * len(counts)) <= 1
    ]
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, item_id) AS rank,
               *, {threshold} AS min_votes
        FROM (SELECT item_id, title, vote_count,
                     (vote_count * mean + {threshold} * avg(mean) OVER ()) / (vote_count + {threshold}) AS score
              FROM (SELECT *, if(isfinite(vote_average), vote_average, NULL) AS mean FROM {corpus}))
        WHERE vote_count >= {threshold} QUALIFY rank <= 10"""
    assert_same_table(chart, run_sql(expected_sql, data_dir))


def test_min_ratings_threshold_is_inclusive(spark):
    ratings = create_local_table(
        spark,
        [(1, count, 3.0, 0) for count in (24, 25, 26) for _ in range(count)],
        SCHEMAS["ratings"],
    )
    movies = create_local_table(
        spark, [(24, "a", None), (25, "b", None)], SCHEMAS["movies"]
    )
    assert_rows(movies_with_min_ratings(ratings, movies), [(25, 25, 3.0, "b")])


def test_split_is_independent_of_partitioning(spark, odd_dir):
    ratings = Inputs(spark, odd_dir).table("ratings")
    assert_rows(
        TUNING_SPLIT.labelled(ratings.repartition(5)),
        collect_sorted_rows(TUNING_SPLIT.labelled(ratings)),
    )


def test_split_partition_can_be_read_directly(spark, odd_dir, tmp_path):
    splits_df = split_ratings(spark, odd_dir, f"{tmp_path}/sets")
    validation_df = spark.read.parquet(f"{tmp_path}/sets/tuning_set=validation")
    assert_rows(
        validation_df,
        collect_sorted_rows(
            splits_df.filter("tuning_set = 'validation'").drop("tuning_set")
        ),
    )


def test_distinct_user_estimates_are_accurate_at_scale_with_duplicates(spark):
    sizes = [1, 30, 2_000, 150_000]
    movies = create_local_table(spark, zip(sizes), "item_id bigint")
    ratings = movies.withColumn(
        "user_id", explode(sequence(lit(2**40 + 1), col("item_id") + 2**40))
    )
    for size, n_ratings, estimate in estimate_distinct_users(
        ratings.union(ratings)
    ).collect():
        assert n_ratings == 2 * size and abs(estimate - size) <= 0.03 * size


def test_distinct_user_estimates_are_exact_at_low_cardinality(spark, odd_dir):
    expected_sql = """
        SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS approx_users
        FROM (FROM ratings UNION ALL BY NAME FROM new_ratings) WHERE isfinite(rating) GROUP BY item_id"""
    assert_same_table(
        approx_movie_audience(spark, odd_dir).toArrow(), run_sql(expected_sql, odd_dir)
    )


def test_biases_are_unchanged_when_skewed_keys_are_split(spark, odd_dir, no_broadcast):
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        biases = baselines.fit_biases(Inputs(spark, odd_dir).ratings())
    assert_same_table(biases.toArrow(), run_sql(baselines_sql.BIAS_BASELINE, odd_dir))


@pytest.mark.parametrize("by", [[], ["list"]])
def test_top_k_unseen_paginates_for_heavy_users(spark, monkeypatch, by):
    monkeypatch.setattr(unseen, "PAGE_LENGTH", 8)
    rng = random.Random(0)
    lists = [rng.sample(range(50), 40) for _ in range(3 if by else 1)]
    seen = {user: rng.sample(range(50), user) for user in range(51)}
    ranking = [
        (list_id, movie, pos)
        for list_id, movies in enumerate(lists)
        for pos, movie in enumerate(movies, 1)
    ]
    actual = unseen.top_k_unseen(
        create_local_table(
            spark,
            [(user, user % len(lists)) for user in seen],
            "user_id bigint, list int",
        ),
        create_local_table(spark, ranking, "list int, item_id bigint, position bigint"),
        create_local_table(
            spark,
            [(user, movie) for user in seen for movie in seen[user] * 2],
            "user_id bigint, item_id bigint",
        ),
        3,
        by,
    )
    unseen_by_user = {
        user: [movie for movie in lists[user % len(lists)] if movie not in seen[user]]
        for user in seen
    }
    expected = [
        (user, rank, movie)
        for user in seen
        for rank, movie in enumerate(unseen_by_user[user][:3], 1)
    ]
    assert_rows(actual.select("user_id", "rank", "item_id"), expected)


def test_genre_profiles_shuffle_each_rating_once_regardless_of_genre_count(spark):
    ratings = spark.range(20_000).selectExpr(
        "id AS user_id", "1L AS item_id", "4D AS rating"
    )
    movies = create_local_table(spark, [(1, "Title", "a|b|c|d|e")], SCHEMAS["movies"])
    with measured(spark) as metrics:
        assert (
            genre_profiles(ratings, movies)
            .filter("is_favorite AND genre = 'a'")
            .count()
            == 20_000
        )
    assert metrics.shuffled_rows < 3 * 20_000
