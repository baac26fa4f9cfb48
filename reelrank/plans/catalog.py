"""Views of the catalog and its credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog
from reelrank.operators.audit import audit_catalog
from reelrank.plans.inputs import Inputs


def join_catalog_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the catalog with the credits, keeping all columns of both."""
    return Inputs(spark, data_dir).corpus_with_credits()


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the joined table: the five movies with the lowest ids."""
    inputs = Inputs(spark, data_dir)
    titles = inputs.table("movie_credits").select("item_id", "credit_title")
    movies = catalog.join_credits(inputs.table("movie_catalog"), titles)
    return catalog.preview(
        movies.select("item_id", "title", "credit_title", "overview")
    )


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested title to its matching movie ids, exposing unknown and ambiguous titles."""
    inputs = Inputs(spark, data_dir)
    return catalog.resolve_titles(
        inputs.table("title_requests").select("request_id", "title"), inputs.corpus
    )


def metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cast, crew, keyword and genre lists into one row per entry."""
    return catalog.explode_list_entries(Inputs(spark, data_dir).corpus_with_credits())


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's director and its first three cast members, keywords and genres."""
    return catalog.extract_features(Inputs(spark, data_dir).corpus_with_credits())


def metadata_soup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's features into the normalized text used for metadata similarity."""
    return catalog.build_metadata_soups(Inputs(spark, data_dir).corpus_with_credits())


def audit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would cause the content jobs to drop, conflate or poorly represent movies."""
    inputs = Inputs(spark, data_dir)
    return audit_catalog(inputs.table("movie_catalog"), inputs.table("movie_credits"))
