"""Top-k lists and full rankings that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from reelrank.functions.numbers import rank_key
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_INDEX_BITS = 33


def score_desc_order(score_column: str, tie_break: str = "item_id") -> SortOrder:
    """Return the standard ranking order: score descending, nulls last, ties broken by ascending id."""
    return [rank_key(col(score_column)).desc_nulls_last(), col(tie_break)]


def top_k(
    df: DataFrame, order: SortOrder, k: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` per group before the shuffle, so skewed groups are small
    by the time they are ranked. (Spark applies this window group limit for ``k`` up to 1000.)
    """
    if not group_by:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k) if group_by else ranked


def with_row_numbers(
    df: DataFrame, order: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, per group or overall, as ``position``.

    The sort is distributed, and only per-partition row counts are collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*group_by, *order).withColumn("_row", monotonically_increasing_id())
    )
    partition_id = shiftright("_row", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    position = lit(list(partition_starts))[partition_id] + col("_row").bitwiseAND(
        2**_ROW_INDEX_BITS - 1
    )
    numbered = ordered.withColumn("position", position).drop("_row")
    if not group_by:
        return numbered
    group_offsets = numbered.groupBy(*group_by).agg(
        (F.min("position") - 1).alias("_before")
    )
    position_in_group = col("position") - col("_before")
    return (
        lookup_join(numbered, group_offsets, group_by)
        .withColumn("position", position_in_group)
        .drop("_before")
    )
