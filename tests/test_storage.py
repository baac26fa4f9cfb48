"""Tests for scratch storage, persisted tables and their maintenance jobs."""

from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelrank.plans import content_sql, maintenance, maintenance_sql
from reelrank.plans.inputs_sql import EXPORT_RECORDS
from reelrank.sources import scratch, store
from reelrank.sources.tables import create_local_table
from tests.support import (
    assert_rows,
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    stop_before_publishing,
    write_tables,
)


def _first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_file = _first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_file = _first_input_file(scratch.materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None) or tempfile.gettempdir()
    )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_compaction_does_not_drop_or_duplicate_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MIN_BATCHES_TO_COMPACT", 2)
    schema = "key int, n bigint"
    table = store.MergedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert table.read().isEmpty()
    merged = [
        table.merge(batch, create_local_table(spark, [(0, 1), (batch, 10)], schema))
        for batch in (3, 1, 3, 2, 1)
    ]
    assert merged == [True, True, False, True, False]
    assert (tmp_path / "snapshots" / "version=000000002").exists()
    assert_rows(table.read(), [(0, 3), (1, 10), (2, 10), (3, 10)])
    assert_rows(
        table.read(create_local_table(spark, [(0,), (3,)], "key int")),
        [(0, 3), (3, 10)],
    )


def test_merged_table_without_combiner_keeps_all_rows(spark, tmp_path):
    table = store.MergedTable(spark, str(tmp_path), "id bigint")
    table.merge("a", spark.range(2))
    table.compact()
    table.merge("b", spark.range(1))
    assert_rows(table.read(), [(0,), (0,), (1,)])


@pytest.mark.parametrize(
    ("name", "stop_at"),
    [
        ("append_new_ratings", "batch=0"),
        ("upsert_ratings", "batch=0"),
        ("merge_item_stats", "batch=5"),
        ("merge_catalog_export", "version=000000000"),
    ],
)
def test_job_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, name, stop_at
):
    job = getattr(maintenance, name)
    expected = run_sql(getattr(maintenance_sql, name.upper()), odd_dir)
    with stop_before_publishing(stop_at):
        job(spark, odd_dir, str(tmp_path))
    assert_same_table(job(spark, odd_dir, str(tmp_path)).toArrow(), expected)
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert_same_table(job(spark, odd_dir, str(tmp_path)).toArrow(), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_replayed_export_does_not_overwrite_newer_export(spark, tmp_path):
    def merge_export(title):
        export = [("a.csv", "catalog", f"id,title\n1,{title}\n")]
        data_dir = write_tables(
            tmp_path / title,
            movie_catalog=[(1, "Stored"), (2, "Kept")],
            metadata_files=export,
        )
        return maintenance.merge_catalog_export(
            spark, data_dir, f"{tmp_path}/out"
        ).select("item_id", "title", "action")

    merge_export("First")
    merge_export("Second")
    assert_rows(merge_export("First"), [(1, "Second", "updated"), (2, "Kept", "kept")])


def _write_merged_tables(data_dir: str, output_dir: Path) -> str:
    """Write the catalog and credits tables that result from upserting the export in ``data_dir``."""
    latest_credits_sql = """(SELECT * EXCLUDE (file_name, place) FROM credits_records
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, place DESC) = 1)"""
    queries = {"stop_words": "FROM stop_words"}
    for name, updates in (
        ("movie_catalog", "exported_catalog"),
        ("movie_credits", latest_credits_sql),
    ):
        queries[name] = (
            f"WITH {EXPORT_RECORDS} FROM {name} ANTI JOIN {updates} USING (item_id) UNION ALL FROM {updates}"
        )
    return write_tables(
        output_dir,
        **{
            name: collect_sorted_rows(run_sql(sql, data_dir))
            for name, sql in queries.items()
        },
    )


def _assert_matches_rebuild(neighbors, data_dir: str) -> None:
    queries = {
        "overview": content_sql.OVERVIEW_NEIGHBORS_ALL,
        "metadata": content_sql.METADATA_NEIGHBORS_ALL,
    }
    assert_rows(
        neighbors,
        [
            (kind, *row)
            for kind, sql in queries.items()
            for row in collect_sorted_rows(run_sql(sql, data_dir))
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_refreshed_neighbors_match_full_rebuild(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    _assert_matches_rebuild(
        maintenance.refresh_neighbor_tables(spark, data_dir),
        _write_merged_tables(data_dir, tmp_path),
    )
