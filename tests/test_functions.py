"""Tests for column expressions against hand-computed values. Malformed values and records are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, transform

from reelrank.functions import fields, metadata, numbers, text
from reelrank.sources.tables import create_local_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_local_table(spark, zip(values), f"value {data_type}")
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_is_finite_rejects_null_nan_and_infinity(apply):
    values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0]
    assert apply(numbers.is_finite, values, "double") == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]


def test_weighted_rating_shrinks_towards_global_mean(apply):
    def make_scorer(min_votes):
        return lambda votes: numbers.weighted_rating(
            votes, lit(8.0), lit(min_votes), lit(6.0)
        )

    assert apply(make_scorer(160.0), [200, 0], "bigint") == pytest.approx(
        [7.111111, 6.0]
    )
    assert apply(make_scorer(0.0), [0], "bigint") == [None]


def test_hash_bucket_is_reproducible_outside_spark(apply):
    ids = [0, -5, 2**63 - 1]
    expected = [
        int(hashlib.md5(f"2:{value}".encode()).hexdigest()[:8], 16) % 10
        for value in ids
    ]
    assert (
        apply(lambda _: numbers.hash_bucket(2, ["value"], 10), ids, "bigint")
        == expected
    )


def test_words_extracts_unicode_tokens_of_at_least_two_characters(apply):
    texts = ["Zoé's j.j.abrams a_b x 42", None, "ВОЙНА m² cafe\u0301s"]
    assert apply(text.words, texts) == [
        ["zoé", "abrams", "a_b", "42"],
        [],
        ["война", "m²", "cafe"],
    ]


def test_pipe_separated_drops_blanks_and_duplicates(apply):
    assert apply(text.pipe_separated, ["Drama| Drama|drama|", "", None]) == [
        ["Drama", "drama"],
        [],
        [],
    ]


def test_parse_entries_returns_null_for_invalid_json_arrays(apply):
    values = [
        None,
        "",
        "null",
        '{"name": "A"}',
        '[{"name": "A"}',
        "[{'name': 'A'}]",
        "[] x",
        "[]}",
        "[],[]",
        '"[]"',
    ]
    values += [
        '[{"name":"A"}],"x":1',
        '[{"name":"A"}],"list":[{"name":"B"}]',
        '[],"closed":true}',
        "[]]",
    ]
    assert apply(metadata.parse_entries, values) == [None] * len(values)


def test_parse_entries_preserves_positions_of_invalid_elements(apply):
    values = [
        ' [{"name": "Zo\\u00e9"}, 3, null, [1], {"id": 1}, {"name": "B"}]\n',
        "[]",
    ]
    assert apply(lambda col: metadata.parse_entries(col)["name"], values) == [
        ["Zoé", None, None, None, None, "B"],
        [],
    ]


def test_fail_fast_error_includes_invalid_value(apply):
    with pytest.raises(Exception, match="Not a JSON array: oops"):
        apply(lambda col: metadata.parse_entries(col, fail_fast=True), ["[]", "oops"])


def test_director_returns_first_exact_job_match_with_name(apply):
    crew = """[{"job": "Art Director", "name": "A"}, {"job": "Director"}, {"job": "director", "name": "B"},
               {"job": "Director", "name": "C"}, {"job": "Director", "name": "D"}]"""
    assert apply(
        lambda col: metadata.director(metadata.parse_entries(col)), [crew, "[]", None]
    ) == ["C", None, None]


def test_metadata_soup_normalizes_names_and_keeps_empty_fields(apply):
    cast = lit(["Ann Lee", "Jo Day-Ray", "Zoé Kim"])
    empty_array = array().cast("array<string>")
    actual = apply(
        lambda name: metadata.metadata_soup(
            lit(["Time Travel"]), cast, name, lit(["Sci Fi"])
        ),
        ["J. J. Rect"],
    )
    assert actual == ["timetravel annlee joday-ray zoékim j.j.rect scifi"]
    assert apply(
        lambda name: metadata.metadata_soup(
            empty_array, empty_array, name, empty_array
        ),
        [None],
    ) == ["   "]


def test_integer_parsing_is_strict(apply):
    texts = [
        "+7",
        "-0012",
        str(2**63 - 1),
        str(2**63),
        "1.0",
        " 1",
        "1\n",
        "١",
        "",
        None,
    ]
    assert apply(fields.integer, texts) == [7, -12, 2**63 - 1, *[None] * 7]


def test_csv_fields_rejects_malformed_quoting(apply):
    records = ['1,"A, The",', 'a"b,"""c"""', '"",,""""', '1,"open', '"a"b,c', ""]
    expected = [
        ["1", "A, The", None],
        ['a"b', '"c"'],
        [None, None, '"'],
        None,
        None,
        [None],
    ]
    assert apply(fields.csv_fields, records) == expected


def test_unclosed_quote_does_not_corrupt_other_records(apply):
    assert apply(fields.csv_records, ['1,"open\n2,"fine"\n\n3,x', ""]) == [
        ['1,"open', '2,"fine"', "", "3,x"],
        [],
    ]


def test_csv_round_trip(apply):
    rng = random.Random(0)
    fragments = ["a", "é", " ", ",", '"', "\\", "\n", "\r\n", "\r", "🎬"]
    tables = [
        [
            ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    tables.append([['"x",\n' * 50_000, "long"]])
    csv_texts = []
    for i, table in enumerate(tables):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n" if i % 2 else "\n").writerows(table)
        csv_texts.append(buffer.getvalue())
    parsed = apply(
        lambda col: transform(fields.csv_records(col), fields.csv_fields), csv_texts
    )
    assert parsed == [
        [[value or None for value in row] for row in table] for table in tables
    ]
