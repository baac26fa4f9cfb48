"""Data quality checks that report issues without modifying the input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    trim,
    when,
)

from reelrank.functions.metadata import director, parse_entries
from reelrank.functions.numbers import is_finite
from reelrank.functions.text import fill_null_text
from reelrank.operators.joins import lookup_join, union_all
from reelrank.operators.ratings import USER_ITEM_KEYS

HALF_STAR_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]


def audit_rating_log(
    log: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Audit a raw rating log, returning one row per ``check_name`` with its matching row count as ``n_rows``."""
    rating = col("rating")
    row_count = col("count")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    # Aggregate in two stages so a user-item pair with many distinct rows is reduced before it reaches a single task.
    pair_stats = (
        log.groupBy(*USER_ITEM_KEYS, "rating", "ts")
        .count()
        .groupBy(*USER_ITEM_KEYS)
        .agg(
            F.sum(row_count).alias("rows"),
            F.count("*").alias("distinct_rows"),
            sum_if(~is_finite(rating), row_count).alias("no_rating"),
            sum_if(
                is_finite(rating) & ~rating.isin(HALF_STAR_RATINGS), row_count
            ).alias("off_scale"),
            sum_if(col("ts").isNull(), row_count).alias("no_time"),
        )
    )
    pair_stats = lookup_join(
        pair_stats,
        movies.select("item_id", lit(True).alias("listed")),
        "item_id",
        "left",
        like=log,
    )
    pair_stats = lookup_join(
        pair_stats,
        profiles.select("user_id", lit(True).alias("profiled")),
        "user_id",
        "left",
        like=log,
    )
    checks = {
        "rows": F.sum("rows"),
        "no_rating": F.sum("no_rating"),
        "off_scale": F.sum("off_scale"),
        "no_time": F.sum("no_time"),
        "unknown_movie": sum_if(col("listed").isNull(), col("rows")),
        "no_profile": sum_if(col("profiled").isNull(), col("rows")),
        "repeated_row": F.sum("rows") - F.sum("distinct_rows"),
        "repeated_pair": F.sum("rows") - F.count("*"),
    }
    totals = pair_stats.agg(
        *(coalesce(count, lit(0)).alias(name) for name, count in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "n_rows")


def _explode_failed_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return df.select("item_id", explode(failed_checks).alias("problem"))


def audit_catalog(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Report missing, ambiguous or malformed content recommender inputs, one row per ``item_id`` and ``problem``."""
    duplicate_titles = catalog.groupBy("title").count().filter(col("count") > 1)
    enriched_catalog = lookup_join(catalog, duplicate_titles, "title", "left").join(
        credits.select("item_id", lit(True).alias("credited")).distinct(),
        "item_id",
        "left",
    )
    catalog_checks = {
        "no_credits": col("credited").isNull(),
        "shared_title": col("count").isNotNull(),
        "no_overview": trim(fill_null_text(col("overview"))) == "",
        "bad_votes": col("vote_count").isNull() | ~is_finite(col("vote_average")),
        "bad_keywords": parse_entries(col("keywords_json")).isNull(),
        "bad_genres": parse_entries(col("genres_json")).isNull(),
    }
    enriched_credits = (
        credits.groupBy("item_id", "cast_json", "crew_json")
        .count()
        .join(
            catalog.select("item_id", lit(True).alias("cataloged")), "item_id", "left"
        )
        .withColumn("crew", parse_entries(col("crew_json")))
    )
    credits_checks = {
        "no_catalog": col("cataloged").isNull(),
        "repeated_credits": col("count") > 1,
        "bad_cast": parse_entries(col("cast_json")).isNull(),
        "bad_crew": col("crew").isNull(),
        "no_director": col("crew").isNotNull() & director(col("crew")).isNull(),
    }
    return union_all(
        [
            _explode_failed_checks(enriched_catalog, catalog_checks),
            _explode_failed_checks(enriched_credits, credits_checks),
        ]
    )
