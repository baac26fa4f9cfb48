"""Parsing of the cast, crew, keyword and genre JSON arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    json_array_length,
    lit,
    lower,
    raise_error,
    replace,
    transform,
)

from reelrank.functions.text import fill_null_text

ENTRY_TYPE = "struct<name: string, job: string>"
DIRECTOR_JOB = "Director"
NAMES_PER_LIST = 3

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_json_array(cell: Column, element_type: str) -> Column:
    """Parse a cell containing exactly one JSON array of ``element_type``; return null for anything else.

    At the top level Spark would accept a single object or trailing text, so the cell is wrapped in
    an object and followed by a sentinel field. Trailing text could still close that object, so the
    cell must also yield exactly one element when wrapped in an array.
    """
    wrapped_json = concat(lit('{"list":'), cell, lit(',"closed":true}'))
    schema = f"list array<{element_type}>, closed boolean, corrupt string"
    parsed = array(from_json(wrapped_json, schema, _STRICT_JSON))
    is_single_value = json_array_length(concat(lit("["), cell, lit("]"))) == 1
    return get(
        F.filter(
            parsed,
            lambda row: row["closed"] & row["corrupt"].isNull() & is_single_value,
        ),
        0,
    )["list"]


def parse_entries(cell: Column, fail_fast: bool = False) -> Column:
    """Parse a cell into ``(name, job)`` structs, preserving order; return null if it isn't a JSON array.

    Non-object elements keep their position as entries with a null name. With ``fail_fast``,
    a cell that isn't a JSON array fails the job instead.
    """
    per_element = transform(
        _parse_json_array(cell, "string"),
        lambda element: from_json(element, ENTRY_TYPE),
    )
    entries = coalesce(_parse_json_array(cell, ENTRY_TYPE), per_element)
    if fail_fast:
        return coalesce(
            entries,
            raise_error(concat(lit("Not a JSON array: "), fill_null_text(cell))),
        )
    return entries


def names(entries: Column) -> Column:
    """Return the non-null entry names, or an empty array if the list couldn't be parsed."""
    return coalesce(array_compact(entries["name"]), array())


def top_names(entries: Column, count: int = NAMES_PER_LIST) -> Column:
    """Return the first ``count`` names. Lists are stored with their most important entries first."""
    return F.slice(names(entries), 1, count)


def director(crew: Column) -> Column:
    """Return the first non-null crew name whose job equals ``DIRECTOR_JOB``, or null if there is none."""
    return get(names(F.filter(crew, lambda entry: entry["job"] == DIRECTOR_JOB)), 0)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove its spaces, so that two people don't match on a first name alone."""
    return lower(replace(fill_null_text(name), lit(" "), lit("")))


def metadata_soup(
    keywords: Column, cast: Column, director_name: Column, genres: Column
) -> Column:
    """Join a movie's normalized metadata names with spaces. Empty fields keep their separator."""
    fields = (keywords, cast, array(director_name), genres)
    return concat_ws(
        " ", *(array_join(transform(field, normalize_name), " ") for field in fields)
    )
