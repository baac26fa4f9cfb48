"""Tests that incremental jobs avoid redundant scans and accumulate results across batches."""

from __future__ import annotations

import json

from reelrank.plans import content_sql, maintenance
from tests.support import assert_same_table, measured, run_sql, settings, write_tables


def _make_movie(item_id: int, overview: str, actor: str) -> tuple[tuple, tuple]:
    return (item_id, None, overview), (item_id, None, json.dumps([{"name": actor}]))


def _make_export(*movies: tuple[tuple, tuple]) -> list[tuple]:
    catalog = "".join(f"{item_id},{overview}\n" for (item_id, _, overview), _ in movies)
    credits = "".join(
        '{},,"{}",\n'.format(item_id, cast.replace('"', '""'))
        for _, (item_id, _, cast) in movies
    )
    return [
        ("a.csv", "catalog", f"id,overview\n{catalog}"),
        ("b.csv", "credits", f"id,title,cast,crew\n{credits}"),
    ]


def _make_tables(*movies: tuple[tuple, tuple]) -> dict[str, list[tuple]]:
    return dict(zip(["movie_catalog", "movie_credits"], map(list, zip(*movies))))


def test_neighbor_refresh_accumulates_exports_and_ignores_replays(spark, tmp_path):
    base_movies = _make_movie(1, "space war", "Ann"), _make_movie(2, "war drama", "Bob")
    first_batch = _make_movie(10, "space opera", "Ann"), _make_movie(
        2, "space drama", "Ann"
    )
    second_batch = _make_movie(20, "opera drama", "Bob"), _make_movie(
        2, "war opera", "Cy"
    )
    for i, batch in enumerate([first_batch, second_batch, first_batch]):
        input_dir = write_tables(
            tmp_path / str(i),
            **_make_tables(*base_movies),
            metadata_files=_make_export(*batch),
        )
        refreshed_df = maintenance.refresh_neighbor_tables(
            spark, input_dir, f"{tmp_path}/out"
        )
    merged_dir = write_tables(
        tmp_path / "all", **_make_tables(base_movies[0], first_batch[0], *second_batch)
    )
    assert_same_table(
        refreshed_df.toArrow(), run_sql(content_sql.BOTH_NEIGHBOR_TABLES, merged_dir)
    )


def test_new_ratings_are_scanned_once_for_all_batches(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}), measured(
        spark
    ) as stats:
        maintenance.append_new_ratings(spark, odd_dir).collect()
    assert sum("new_ratings.parquet" in plan for plan in stats.plans) == 1
