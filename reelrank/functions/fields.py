"""Delimited text parsing and strict type casting.

Spark's CSV reader tolerates malformed quoting, can't distinguish a missing trailing field from an
empty one and assumes the same column order in all files. Ingestion needs the opposite in each case,
so records are parsed with regexes. Possessive quantifiers keep matching linear and avoid stack
overflows on fields of any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    transform,
    when,
)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
# Matches up to the next unquoted comma or line ending. An unclosed quote corrupts only its own line.
_LENIENT_FIELD = rf"(?:{_QUOTED}(?=[,\r\n]|\z))?+[^,\n]*+"
_RECORD = rf"(?!\z){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+\n?"
# Python regex syntax: matches the leading records with no open quote, which further input cannot change.
_COMPLETE_FIELD = rf'(?!"[^"]*+(?:""[^"]*+)*+\Z)(?:{_QUOTED}(?=[,\r\n]))?+[^,\n]*+'
COMPLETE_RECORD = rf"{_COMPLETE_FIELD}(?:,{_COMPLETE_FIELD})*+\n"
COMPLETE_RECORDS = rf"(?:{COMPLETE_RECORD})*+"
# Matches the rest of a multiline quoted field and captures the character after its closing quote.
QUOTED_FIELD_REMAINDER = r'[^"]*+(?:""[^"]*+)*+"([^"])'

SIGNED_INTEGER = r"[+-]?[0-9]+"
UNSIGNED_INTEGER = r"[0-9]+"
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
ANY_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"


def csv_records(body: Column) -> Column:
    """Split CSV content into records, stripping the trailing LF or CRLF. Quoted line breaks are preserved."""
    records = regexp_extract_all(body, lit(_RECORD), 0)
    return transform(records, lambda record: rtrim(record, lit("\r\n")))


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, with empty fields as null. Return null if quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    fields = regexp_extract_all(concat(lit(","), record), lit(rf"\G,({_FIELD})"), 1)
    return when(
        record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(fields, unquote)
    )


def number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type`` if it fully matches the pattern and fits the type; otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null if invalid."""
    return number(text, SIGNED_INTEGER, "bigint")


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null for a valid record."""
    return coalesce(*(when(failed, name) for name, failed in checks.items()))
