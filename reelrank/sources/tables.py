"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "new_ratings": "user_id bigint, item_id bigint, rating double, ts bigint, batch_no int",
    "movies": "item_id bigint, title string, genres string",
    "user_profiles": "user_id bigint, gender string, age int, occupation int, zip string",
    "movie_catalog": (
        "item_id bigint, title string, overview string, vote_count bigint, vote_average double, "
        "popularity double, keywords_json string, genres_json string"
    ),
    "movie_credits": "item_id bigint, credit_title string, cast_json string, crew_json string",
    "release_lines": "folder string, file_name string, line_no bigint, line string",
    "metadata_files": "file_name string, kind string, body string",
    "later_metadata_files": "file_name string, kind string, body string",
    "title_requests": "request_id bigint, user_id bigint, title string, ts bigint",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint",
    "stop_words": "word string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. The rows are embedded in the plan, so its exact size is known."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_table(spark, [], schema)
