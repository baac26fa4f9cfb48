"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import pytest

from reelrank.operators.joins import lookup_join
from reelrank.plans import baselines, catalog, charts, content, ratings
from reelrank.sources.tables import read_table
from tests.support import executed_plan, measured, settings


def test_top_chart_prunes_text_columns_and_pushes_down_filter(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(charts.top_chart(spark, sample_dir))
    assert "overview" not in plan and "_json" not in plan
    assert "GreaterThanOrEqual(vote_count," in plan and "TakeOrderedAndProject" in plan


def test_item_stats_use_partial_aggregation_and_single_shuffle(spark, sample_dir):
    plan = executed_plan(ratings.item_rating_stats(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<item_id:bigint,rating:double>" in plan


def test_metadata_is_parsed_in_the_jvm(spark, odd_dir):
    plan = executed_plan(catalog.metadata_soup(spark, odd_dir))
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "job", [content.similar_by_metadata, baselines.best_unseen_movies]
)
def test_recommendation_jobs_avoid_cross_joins(spark, odd_dir, job, no_broadcast):
    with measured(spark) as stats:
        job(spark, odd_dir).collect()
    assert len(stats.plans) > 1
    assert not any("Cartesian" in plan or "NestedLoop" in plan for plan in stats.plans)


def test_lookup_join_avoids_rewriting_stored_tables_and_samples_facts_once(
    spark, odd_dir, no_broadcast
):
    ratings_df = read_table(spark, odd_dir, "ratings")
    movies_df = read_table(spark, odd_dir, "movies")
    with measured(spark) as stats:
        for lookup_df in (
            movies_df,
            movies_df.drop("genres").filter("title IS NOT NULL"),
        ):
            lookup_join(ratings_df, lookup_df, "item_id")
    assert (stats.scratch_tables, len(stats.plans)) == (0, 1)
