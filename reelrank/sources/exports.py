"""Readers for catalog and credits exports: CSV files whose quoted fields contain free text, JSON and newlines.

An export is laid out as ``<export>/catalog/<file>`` and ``<export>/credits/<file>``, or Hive-style as
``kind=catalog/file_name=<file>/<part>``, or is a single file. Files whose names sort later are newer.

Records can span lines, so a line boundary is not always a record boundary. Each file block is split into chunks
of lines, and only a small summary of each chunk's quote state is scanned sequentially. When a chunk starts inside
a quoted field, its leading lines move to the previous section. This yields small sections of complete records
that can be parsed in parallel.

Malformed records never fail the parse. Every record has a ``problem`` column, which is null if it is valid.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    first,
    get,
    inline,
    left,
    lit,
    ltrim,
    posexplode_outer,
    sort_array,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.functions.fields import (
    ANY_DECIMAL,
    QUOTED_FIELD_REMAINDER,
    COMPLETE_RECORD,
    COMPLETE_RECORDS,
    csv_fields,
    csv_records,
    first_failed_check,
    integer,
    number,
)
from reelrank.functions.numbers import finite_or_null
from reelrank.functions.paths import is_named, segment, segment_name
from reelrank.operators.joins import spread
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.scratch import materialize

CATALOG_COLUMNS = [
    "item_id",
    "title",
    "overview",
    "vote_count",
    "vote_average",
    "popularity",
    "keywords_json",
    "genres_json",
]
CREDITS_COLUMNS = ["item_id", "credit_title", "cast_json", "crew_json"]

SECTION_CHARACTERS = 2**18
# A quote still unclosed after this many characters is treated as a stray quote.
MAX_RECORD_CHARACTERS = 2**26

_CHUNK_SCHEMA = (
    "file_path string, file_name string, block bigint, number bigint, text string, size bigint, first_line string, "
    "ends_open boolean, closes boolean, n_head bigint, stays_open boolean"
)
_PLACE_SCHEMA = "file_path string, block bigint, number bigint, header string, head_section bigint, cut bigint, section bigint"


def read_files(spark: SparkSession, export: str, kind: str) -> DataFrame:
    """Read the ``catalog`` or ``credits`` files as one row per ``file_name`` and numbered ``section``.

    Each section's ``body`` is a self-contained CSV: the header line followed by complete records.
    """
    is_part_file = segment(1).startswith("file_name=")
    lines = spark.read.text(export, lineSep="\n", recursiveFileLookup=True)
    if not SharedPath(spark, export).is_file():
        lines = lines.where(
            is_named(when(is_part_file, segment(2)).otherwise(segment(1)), kind)
        )
    lines = lines.select(
        "_metadata.file_path",
        segment_name(when(is_part_file, segment(1)).otherwise(segment(0))).alias(
            "file_name"
        ),
        "_metadata.file_block_start",
        "value",
    )
    chunks = materialize(_chunk_lines(lines))
    join_keys = ["file_path", "block", "number"]
    assigned_chunks = chunks.join(_places(chunks.drop("file_name", "text")), join_keys)

    text, split_offset = col("text"), col("cut")
    head = struct(
        col("head_section").alias("section"), left(text, split_offset).alias("text")
    )
    tail = struct("section", substr(text, split_offset + 1).alias("text"))
    fragments = assigned_chunks.select(
        *join_keys, "file_name", "header", inline(array(head, tail))
    ).where(text != "")
    ordered_texts = sort_array(collect_list(struct("block", "number", "text")))["text"]
    sections = spread(fragments, "file_path", "section").groupBy(
        "file_path", "file_name", "section"
    )
    return sections.agg(
        concat(first("header"), array_join(ordered_texts, "")).alias("body")
    ).drop("file_path")


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group each file block's lines into numbered chunks and summarize each chunk's quote state.

    Assuming the chunk starts at a record boundary, ``ends_open`` is true if it ends inside quotes.
    Assuming it starts inside quotes, ``closes`` is whether the quoted field terminates validly (null if it
    continues past the chunk), ``n_head`` is the number of characters up to the end of that record, and
    ``stays_open`` replaces ``ends_open``. A file's first chunk stores the header separately in ``first_line``.
    """
    chunk_size = SECTION_CHARACTERS
    record_re, records_re, remainder_re = map(
        re.compile, (COMPLETE_RECORD, COMPLETE_RECORDS, QUOTED_FIELD_REMAINDER)
    )

    def iter_chunks(texts: Iterator[str]) -> Iterator[str]:
        buffer, size = [], 0
        for text in texts:
            if size >= chunk_size:
                yield "".join(buffer)
                buffer, size = [], 0
            buffer.append(text)
            size += len(text)
        yield "".join(buffer)

    def summarize_quotes(text: str) -> tuple[bool, bool | None, int, bool]:
        closing_match = remainder_re.match(text)
        head_match = record_re.match(f'"{text}')
        n_head = head_match.end() - 1 if head_match else len(text)
        ends_open, tail_ends_open = (
            records_re.match(text, start).end() < len(text) for start in (0, n_head)
        )
        return (
            ends_open,
            closing_match and closing_match[1] in ",\r\n",
            n_head,
            not head_match or tail_ends_open,
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, name, block), block_rows in groupby(rows, itemgetter(0, 1, 2)):
            texts = (f"{text}\n" for *_, text in block_rows)
            first_line = None if block else next(texts)
            for index, text in enumerate(iter_chunks(texts)):
                row = (
                    path,
                    name,
                    block,
                    index,
                    text,
                    len(text),
                    None if index else first_line,
                    *summarize_quotes(text),
                )
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    return lines.mapInArrow(chunk_partition, schema)


def _places(summaries: DataFrame) -> DataFrame:
    """Assign chunks to sections by propagating the quote state through each file.

    A chunk's first ``cut`` characters belong to ``head_section`` and the rest to ``section``.
    """
    max_record_size = MAX_RECORD_CHARACTERS

    def assign_sections(file_chunks: pa.Table) -> pa.Table:
        chunks = file_chunks.sort_by(
            [("block", "ascending"), ("number", "ascending")]
        ).to_pylist()
        # Scan backwards: a quote only opens a field if it is validly closed, which depends on later chunks.
        closes_later, distance = False, 0
        for chunk in reversed(chunks):
            chunk["closes_later"] = closes_later and distance < max_record_size
            distance += chunk["size"]
            if chunk["closes"] is not None:
                closes_later, distance = chunk["closes"], 0

        assignments = []
        header = chunks[0]["first_line"]
        section = -1
        in_quotes = False
        for chunk in chunks:
            head_section = section
            split_offset = chunk["n_head"] if in_quotes else 0
            section += split_offset < chunk["size"]
            key = {name: chunk[name] for name in ("file_path", "block", "number")}
            assignments.append(
                dict(
                    key,
                    header=header,
                    head_section=head_section,
                    cut=split_offset,
                    section=section,
                )
            )
            in_quotes = (
                chunk["closes_later"]
                and chunk["stays_open" if in_quotes else "ends_open"]
            )
        return pa.Table.from_pylist(assignments)

    return summaries.groupBy("file_path").applyInArrow(assign_sections, _PLACE_SCHEMA)


def parse_catalog(files: DataFrame) -> DataFrame:
    """Parse catalog files, resolving columns by each file's header. Missing columns are null."""

    def get_field(name: str) -> Column:
        return get("fields", (array_position("header", name) - 1).cast("int"))

    def parse_double(name: str) -> Column:
        return finite_or_null(number(get_field(name), ANY_DECIMAL, "double"))

    columns = {
        "item_id": integer(get_field("id")),
        "title": get_field("title"),
        "overview": get_field("overview"),
        "vote_count": integer(get_field("vote_count")),
        "vote_average": parse_double("vote_average"),
        "popularity": parse_double("popularity"),
        "keywords_json": get_field("keywords"),
        "genres_json": get_field("genres"),
    }
    return _parse_records(files, columns, F.size("header"))


def parse_credits(files: DataFrame) -> DataFrame:
    """Parse credits files, resolving the four columns by position because header names vary."""
    columns = {name: get("fields", index) for index, name in enumerate(CREDITS_COLUMNS)}
    return _parse_records(
        files, columns | {"item_id": integer(columns["item_id"])}, lit(len(columns))
    )


def _parse_records(
    files: DataFrame, columns: Mapping[str, Column], n_fields: Column
) -> DataFrame:
    body_without_bom = ltrim("body", lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    section = col("section") if "section" in files.columns else lit(0).alias("section")
    records = (
        files.select(
            "file_name", section, csv_records(body_without_bom).alias("records")
        )
        .withColumn("header", csv_fields(get("records", 0)))
        .select(
            "file_name",
            "section",
            "header",
            posexplode_outer("records").alias("position", "text"),
        )
        .where(col("position") > 0)
        .withColumns(
            {
                "position": struct("section", "position"),
                "fields": csv_fields(col("text")),
            }
        )
        .drop("section")
    )
    checks = {
        "bad_quoting": col("fields").isNull(),
        "field_count": ~F.size("fields").eqNullSafe(n_fields),
        "bad_item_id": col("item_id").isNull(),
    }
    return (
        records.withColumns(dict(columns))
        .withColumn("problem", first_failed_check(checks))
        .drop("header", "fields")
    )


def read_catalog(spark: SparkSession, export: str) -> DataFrame:
    """Read and parse an export's catalog files."""
    return parse_catalog(read_files(spark, export, "catalog"))


def read_credits(spark: SparkSession, export: str) -> DataFrame:
    """Read and parse an export's credits files."""
    return parse_credits(read_files(spark, export, "credits"))
