"""Tokenization of free text and manually entered lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
)

# A word is a sequence of two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def fill_null_text(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates. No stemming or accent folding is applied."""
    return regexp_extract_all(lower(fill_null_text(text)), lit(WORD_PATTERN), 0)


def pipe_separated(text: Column) -> Column:
    """Split a pipe-delimited string like ``Drama|Comedy`` into distinct, trimmed, non-empty values."""
    values = split(fill_null_text(text), r"\|")
    return array_distinct(
        array_remove(transform(values, lambda value: trim(value)), "")
    )
