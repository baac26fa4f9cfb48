"""End-to-end tests for the CLI and for rerunning jobs against stored output."""

from __future__ import annotations

import pytest

from reelrank import cli
from reelrank.plans.content import lookup_stored_neighbors, similar_to_titles
from reelrank.sources.tables import read_table
from tests.support import assert_rows, collect_sorted_rows, write_tables


def test_cli_writes_job_output(spark, sample_dir, tmp_path, capsys):
    cli.main(
        ["run", "trending_movies", "--data", sample_dir, "--output", f"{tmp_path}/out"]
    )
    assert "popularity" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6


def test_cli_finds_similar_titles(spark, odd_dir, capsys):
    cli.main(["similar", "--data", odd_dir, "Movie 3"])
    assert "Movie 4" in capsys.readouterr().out


def test_stored_neighbor_lookup_does_not_require_movie_tables(spark, odd_dir, tmp_path):
    first_run_df = lookup_stored_neighbors(spark, odd_dir, f"{tmp_path}/out")
    requests = collect_sorted_rows(read_table(spark, odd_dir, "title_requests"))
    requests_only_dir = write_tables(tmp_path / "tables", title_requests=requests)
    assert_rows(
        lookup_stored_neighbors(spark, requests_only_dir, f"{tmp_path}/out"),
        collect_sorted_rows(first_run_df),
    )
    stored_df = similar_to_titles(
        spark, requests_only_dir, ["Twin"], "metadata", f"{tmp_path}/out"
    )
    assert stored_df.count() == 20
    assert_rows(
        stored_df,
        collect_sorted_rows(similar_to_titles(spark, odd_dir, ["Twin"], "metadata")),
    )
