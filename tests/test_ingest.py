"""Tests for file ingestion. Corrupt lines and records are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from reelrank.sources import exports, ingest
from tests.support import (
    assert_rows,
    get_file_mtimes,
    settings,
    stop_before_publishing,
    write_files,
)

HEADER = "userId,movieId,rating,timestamp"


def _read_rejected(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/rejected").select("text", "problem")


def test_ratings_csv_loads_valid_rows_and_rejects_invalid_rows(spark, tmp_path):
    invalid_lines = {
        "": "field_count",
        "1;2;3": "field_count",
        "9" * 20 + ",2,3": "bad_user_id",
        "1,2.5,3": "bad_item_id",
    }
    invalid_lines |= {
        f"1,2,{rating}": "bad_rating" for rating in ("NaN", "", "1e1", ".5", '"4"')
    }
    lines = [HEADER, " 1 , +2 , 3.5 ,x,y", HEADER, "-4,5,10", "-4,5,10", *invalid_lines]
    files = {
        "drop 1+%/ratings.csv": "\r\n".join(lines),
        "b/ratings.csv": "7,7,7\n8,8,8\n7,7,7\n",
        "b/other.csv": "1,1,1\n2,2,2",
        "b/never_opened.gz": "not compressed, so reading it would fail",
    }
    loaded_df = ingest.load_ratings_csv(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert_rows(
        loaded_df,
        [("drop 1+%", 1, 2, 3.5), *[("drop 1+%", -4, 5, 10.0)] * 2, ("b", 8, 8, 8.0)],
    )
    assert_rows(_read_rejected(spark, f"{tmp_path}/out"), invalid_lines.items())


def test_movies_csv_loads_valid_rows_and_rejects_invalid_rows(spark, tmp_path):
    invalid_lines = {
        '2,"Cut, Th': "bad_quoting",
        '4,"A"x,Drama': "bad_quoting",
        "5,A,B,C": "field_count",
        "x6,A,B": "bad_item_id",
    }
    lines = [
        "movieId,title,genres",
        '1,"""A"", The (1995) ",Drama|War',
        *invalid_lines,
        "3,,",
        "movieId,title,genres",
    ]
    release_dir = write_files(
        tmp_path / "in", {"folder=a%2Fb/file_name=movies.csv/part-0": "\n".join(lines)}
    )
    loaded_df = ingest.load_movies_csv(spark, release_dir, f"{tmp_path}/out")
    assert_rows(
        loaded_df, [("a/b", 1, '"A", The (1995) ', "Drama|War"), ("a/b", 3, None, None)]
    )
    assert_rows(_read_rejected(spark, f"{tmp_path}/out"), invalid_lines.items())


def test_dat_release_keeps_last_line_per_id_across_splits(spark, tmp_path):
    files = {
        "a/ratings.dat": "1::10::5::100\n2::11::1::0\n1::10::6::100\n1::10::3.5::100\n-1::10::5::100\n1:10::5::100\n",
        "a/users.dat": "1::M::25::4::99999\n",
        "b/users.dat": "1::F::18::3::11111\n1::::?::3000000000::00501\n1::F::50\n",
        "a/movies.dat": "".join(f"10::Take {i}::\n" for i in range(60))
        + "10::Last: Cut:::Drama",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        loaded_df = ingest.load_dat_release(
            spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
        )
    assert_rows(
        loaded_df,
        [
            (1, 10, 5, 100, None, None, None, "00501", "Last: Cut", ":Drama"),
            (2, 11, 1, 0, *[None] * 6),
        ],
    )
    rejection_reasons_df = _read_rejected(spark, f"{tmp_path}/out/ratings").select(
        "problem"
    )
    assert_rows(
        rejection_reasons_df,
        zip(["off_scale", "bad_rating", "bad_user_id", "field_count"]),
    )


def test_catalog_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "catalog/a.csv": (
            '\ufefftitle,id,overview,vote_count,popularity\r\n"A, ""B""",1,"x\r\ny\\",1.5,1e2\r\nShort,2\r\n'
        ),
        "catalog/b.csv": "id,genres,vote_average,other\n3,[,NaN,z\nx,,,\n3, ,7,",
        "catalog/c.csv": "id,title\n",
        "credits/never_opened.gz": "not compressed, so reading it would fail",
        "catalog/d.csv": "title\nNo id\n",
    }
    loaded_df = ingest.load_catalog_csv(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    expected = [
        ("a.csv", 1, 'A, "B"', "x\r\ny\\", None, None, 100.0, None, None),
        ("b.csv", 3, None, None, None, None, None, None, "["),
        ("b.csv", 3, None, None, None, 7.0, None, None, " "),
    ]
    assert_rows(loaded_df, expected)
    assert_rows(
        _read_rejected(spark, f"{tmp_path}/out"),
        [("Short,2", "field_count"), ("x,,,", "bad_item_id"), ("No id", "bad_item_id")],
    )


def test_single_file_is_chunked_on_record_boundaries(spark, tmp_path, monkeypatch):
    record_templates = [
        '{},"line\r\n""two"",\n\nthree"\r\n',
        '{},5" disk\n',
        '{},"never closed\n',
    ]
    record_templates += ["{},plain\n", "\n", '{},""\n']
    body = "id,overview\n" + "".join(
        record_templates[i % 6].format(i) for i in range(90)
    )
    expected_df = exports.parse_catalog(
        spark.createDataFrame([("movies.csv", body)], "file_name string, body string")
    )
    path = f"{write_files(tmp_path, {'movies.csv': body})}/movies.csv"

    monkeypatch.setattr(exports, "SECTION_CHARACTERS", 7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert (
            max(
                len(row.body)
                for row in exports.read_files(spark, path, "catalog").collect()
            )
            < 100
        )
        actual_rows = (
            exports.read_catalog(spark, path)
            .orderBy("position")
            .drop("position")
            .collect()
        )
    assert (
        actual_rows == expected_df.orderBy("position").drop("position").collect()
        and len(actual_rows) == 90
    )


def test_single_file_is_parsed_in_parallel_regardless_of_quoting(
    spark, tmp_path, monkeypatch
):
    fragments = ['"', '""', ',"', '",', '"\n', ",", "\n", "\n", "\r\n", "1", "é🙂"]
    body = "id,overview\n" + "".join(random.Random(1).choices(fragments, k=6000)) + "\n"
    expected_df = exports.parse_catalog(
        spark.createDataFrame([("movies.csv", body)], "file_name string, body string")
    )
    path = f"{write_files(tmp_path, {'movies.csv': body})}/movies.csv"

    monkeypatch.setattr(exports, "SECTION_CHARACTERS", 7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        chunks_df = exports.read_files(spark, path, "catalog")
    records_df = exports.parse_catalog(chunks_df)
    assert records_df.select(spark_partition_id()).distinct().count() > 1
    actual_rows = records_df.orderBy("position").drop("position").collect()
    assert actual_rows == expected_df.orderBy("position").drop("position").collect()


def test_load_is_atomic_and_idempotent(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "in",
        {
            "kind=credits/file_name=a.csv/part-0": 'w,x,y,z\n1,,"[""\\u00e9""]",[]\n2,T,[]\n'
        },
    )
    with stop_before_publishing("out"):
        ingest.load_credits_csv(spark, export_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    assert_rows(
        ingest.load_credits_csv(spark, export_dir, f"{tmp_path}/out"),
        [("a.csv", 1, None, '["\\u00e9"]', "[]")],
    )
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    ingest.load_credits_csv(spark, export_dir, f"{tmp_path}/out")
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_load_allows_missing_files_but_requires_release_directory(spark, tmp_path):
    assert ingest.load_movies_csv(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.load_movies_csv(spark, f"{tmp_path}/missing", f"{tmp_path}/other")
