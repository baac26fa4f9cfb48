"""Exact corpus token statistics, derived from a single histogram of document token counts.

The corpus is tokenized once and only ``(length, count)`` pairs are shuffled. A corpus of t tokens has at most
sqrt(2t) + 1 distinct lengths, so downstream queries are cheap.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from os import PathLike
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
)

from reelrank.llm.texts import select_id_and_text, map_texts, lazy_per_task
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import create_local_table

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LENGTHS_PER_BAND = 4096

_LONG_WHITESPACE_LENGTH = 10_000


def token_lengths(docs: DataFrame, ranks_path: str | PathLike) -> DataFrame:
    """Return the untruncated ``n_tokens`` per ``doc_id`` using a ``.tiktoken`` rank file. Null text counts as 0."""
    ranks = Path(ranks_path).read_bytes()
    length = map_texts(
        col("text"), lazy_per_task(lambda: _make_token_counter(ranks)), "bigint"
    )
    return select_id_and_text(docs).select("doc_id", length.alias("n_tokens"))


def _make_token_counter(rank_file: bytes) -> Callable[[pa.Array], pa.Array]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }

    def make_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    # A very long whitespace run would overflow the stack in tiktoken's pre-tokenizer. It is a single pre-token
    # anyway, so it bypasses that step.
    long_whitespace = regex.compile(rf"(?<!\s)(\s{{{_LONG_WHITESPACE_LENGTH},}}(?!\S))")
    encoders = make_encoder(SPLIT_PATTERN), lazy_per_task(lambda: make_encoder(r"\s+"))

    def count_tokens(text: str) -> int:
        parts = (
            long_whitespace.split(text)
            if len(text) >= _LONG_WHITESPACE_LENGTH
            else [text]
        )
        return sum(len(encoders[i % 2](part)) for i, part in enumerate(parts))

    return lambda texts: pa.array(
        [count_tokens(text) for text in texts.to_pylist()], pa.int64()
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Materialize ``n_docs`` for each distinct ``n_tokens``. Histograms from several corpora can be unioned."""
    return materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))


def context_limit_stats(
    histogram: DataFrame, limits: Sequence[int] = (), quantiles: Sequence[float] = ()
) -> DataFrame:
    """Compute truncation statistics with each observed length and each of ``limits`` as context limit ``n_tokens``.

    ``n_docs`` counts documents of exactly that length and ``docs_over`` counts longer ones. ``truncated_tokens``
    is how many of the ``total_tokens`` remain after truncation; until the next row, it grows by ``docs_over``
    per additional token of context. ``quantiles`` lists the requested quantiles for which this is the smallest
    length covering that fraction of documents. An empty corpus yields no rows.
    """
    limits_df = create_local_table(
        histogram.sparkSession,
        [(limit, 0) for limit in limits],
        "n_tokens bigint, n_docs bigint",
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = (
        histogram.select(length, n_docs)
        .unionByName(limits_df)
        .groupBy(length)
        .agg(F.sum(n_docs).alias("n_docs"))
    )
    counts = counts.withColumns(
        {"tokens": length * n_docs, "band": floor(length / LENGTHS_PER_BAND)}
    )

    def suffix_sum(value_col: str, order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    # Suffix sums are partitioned by length band. Only the band totals go through a single partition, and the
    # maximum text size limits them to about half a million rows.
    bands = counts.groupBy("band").agg(
        F.sum(n_docs).alias("n_docs"), F.sum("tokens").alias("tokens")
    )
    bands = bands.select(
        "band",
        suffix_sum("n_docs", "band").alias("later_docs"),
        suffix_sum("tokens", "band").alias("later_tokens"),
        F.sum(n_docs).over(Window.partitionBy()).alias("total_docs"),
        F.sum("tokens").over(Window.partitionBy()).alias("total_tokens"),
    )
    sums = counts.join(bands.filter("total_docs > 0"), "band").withColumns(
        {
            "docs_over": col("later_docs") + suffix_sum("n_docs", "n_tokens", "band"),
            "tokens_over": col("later_tokens")
            + suffix_sum("tokens", "n_tokens", "band"),
        }
    )

    def contains_quantile(quantile: Column) -> Column:
        rank = greatest(
            ceil(quantile.cast("decimal(12, 11)") * col("total_docs")), lit(1)
        )
        cumulative_docs = col("total_docs") - col("docs_over")
        return (rank > cumulative_docs - n_docs) & (rank <= cumulative_docs)

    return sums.select(
        length,
        n_docs,
        "docs_over",
        (col("total_tokens") - col("tokens_over") + length * col("docs_over")).alias(
            "truncated_tokens"
        ),
        "total_docs",
        "total_tokens",
        F.filter(lit(list(quantiles)).cast("array<double>"), contains_quantile).alias(
            "quantiles"
        ),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return each ``quantile`` with the smallest ``n_tokens`` that covers that fraction of documents."""
    return context_limit_stats(histogram, quantiles=quantiles).select(
        explode("quantiles").alias("quantile"), "n_tokens"
    )
