"""Ingest raw files into typed tables and quarantine invalid records.

Each load writes one directory with an ``accepted`` and a ``rejected`` table. Rejected records keep their
raw text, source location and ``problem``. Both tables are committed atomically, and rerunning a
completed load is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelrank.concurrency import map_concurrently
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_k
from reelrank.sources import exports, releases
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.store import write_atomically


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the valid records from a parser's output."""
    return records.filter(col("problem").isNull()).drop("problem", "text")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records from a parser's output, with their source, raw text and ``problem``."""
    source_columns = [
        name for name in ("folder", "file_name") if name in records.columns
    ]
    return records.filter(col("problem").isNotNull()).select(
        *source_columns, "text", "problem"
    )


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest accepted record for each key, based on folder, file name and position."""
    newest_first = [
        desc(name)
        for name in ("folder", "file_name", "position")
        if name in records.columns
    ]
    return top_k(filter_accepted(records), newest_first, 1, [key]).drop("rank")


def load(
    spark: SparkSession,
    output: str,
    read_records: Callable[[], DataFrame],
    columns: Sequence[str],
    one_per: str | None = None,
) -> DataFrame:
    """Write parsed records to ``output`` and return the accepted ones.

    If ``one_per`` is set, deduplicate on that column, keeping the latest record.
    """

    def write(staging_dir: SharedPath) -> None:
        records = read_records().persist()
        try:
            accepted = (
                get_latest_records(records, one_per)
                if one_per
                else filter_accepted(records)
            )
            accepted.select(*columns).write.parquet(f"{staging_dir}/accepted")
            filter_rejected(records).write.parquet(f"{staging_dir}/rejected")
        finally:
            records.unpersist()

    write_atomically(SharedPath(spark, output), write)
    return spark.read.parquet(f"{output}/accepted")


def load_ratings_csv(spark: SparkSession, release: str, output: str) -> DataFrame:
    """Load a release's ratings from CSV files with a header row."""
    columns = ["folder", "user_id", "item_id", "rating"]
    return load(spark, output, lambda: releases.read_ratings(spark, release), columns)


def load_movies_csv(spark: SparkSession, release: str, output: str) -> DataFrame:
    """Load a release's movies from CSV files with a header row."""
    columns = ["folder", "item_id", "title", "genres"]
    return load(spark, output, lambda: releases.read_movies(spark, release), columns)


def load_dat_release(spark: SparkSession, release: str, output: str) -> DataFrame:
    """Load the three ``::``-delimited files and return the ratings joined with user and movie attributes."""

    def load_file(job: tuple[str, str | None]) -> DataFrame:
        name, key = job
        columns = list(releases.DAT_LAYOUTS[f"{name}.dat"])
        return load(
            spark,
            f"{output}/{name}",
            lambda: releases.read_dat(spark, release, f"{name}.dat"),
            columns,
            key,
        )

    jobs = [("ratings", None), ("users", "user_id"), ("movies", "item_id")]
    ratings, users, movies = map_concurrently(spark, load_file, jobs)
    return lookup_join(
        lookup_join(ratings, users, "user_id", "left"),
        movies,
        "item_id",
        "left",
        like=ratings,
    )


def load_catalog_csv(
    spark: SparkSession, export: str, output: str, one_per: str | None = None
) -> DataFrame:
    """Load an export's catalog files."""
    columns = ["file_name", *exports.CATALOG_COLUMNS]
    return load(
        spark, output, lambda: exports.read_catalog(spark, export), columns, one_per
    )


def load_credits_csv(
    spark: SparkSession, export: str, output: str, one_per: str | None = None
) -> DataFrame:
    """Load an export's credits files."""
    columns = ["file_name", *exports.CREDITS_COLUMNS]
    return load(
        spark, output, lambda: exports.read_credits(spark, export), columns, one_per
    )
