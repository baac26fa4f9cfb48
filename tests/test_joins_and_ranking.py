from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number, spark_partition_id

from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import score_desc_order, top_k, with_row_numbers
from reelrank.sources.tables import create_local_table
from tests.support import assert_rows, executed_plan, collect_sorted_rows, settings

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are identical and some join keys are null."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 != 1 THEN id % 1000 END AS key"
    )
    return spark.range(6000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS value", key_expr
    )


@pytest.fixture
def details(spark):
    return spark.range(800).selectExpr("id AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(facts, details, how, no_broadcast):
    joined_df = lookup_join(facts, details, "key", how)
    assert joined_df.columns[:2] == facts.columns
    assert_rows(
        joined_df,
        collect_sorted_rows(facts.join(details, "key", how).select(*joined_df.columns)),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, facts, details, no_broadcast
):
    with settings(spark, MANY_PARTITIONS):
        partition_sizes = (
            lookup_join(facts, details, "key", "left")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 6000 / 5


def test_small_lookup_table_is_broadcast(facts, details):
    plan = executed_plan(lookup_join(facts, details, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_ranking_ignores_floating_point_error(spark):
    scores_df = create_local_table(
        spark,
        [(1, None), (2, 0.3), (3, 0.1 + 0.2), (4, 0.300001)],
        "item_id int, score double",
    )
    assert_rows(
        top_k(scores_df, score_desc_order("score"), 4).select("rank", "item_id"),
        [(1, 4), (2, 2), (3, 3), (4, 1)],
    )


def test_top_k_applies_group_limit_before_shuffle(facts):
    assert "row_number(), 2, Partial" in executed_plan(
        top_k(facts, ["value"], 2, ["key"])
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_distributed_row_numbers_match_window_row_number(spark, by):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5) AS group", "hash(id) % 50 AS value"
    )
    with settings(spark, MANY_PARTITIONS):
        numbered_df = with_row_numbers(df, ["value", "id"], by)
    expected_df = df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy("value", "id"))
    )
    assert_rows(numbered_df, collect_sorted_rows(expected_df))
