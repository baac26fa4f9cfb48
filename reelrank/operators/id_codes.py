"""Reversible encoding of 64-bit ids as 32-bit codes, since Spark's ALS only supports 32-bit ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    shiftright,
    when,
    xxhash64,
)

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

MAX_ID_RANGES = 16

# Both sizes are prime so that codes are distributed evenly across any number of ALS blocks.
CODE_SPACE_SIZE = 2**31 - 1
CODES_PER_BUCKET = 1_048_573
BUCKETS = CODE_SPACE_SIZE // CODES_PER_BUCKET


class RangeEncoder:
    """Encodes ids that fall within a few ranges arithmetically, avoiding a join."""

    def __init__(self, ids: DataFrame, ranges: Sequence[tuple[int, int]]):
        self._ranges = sorted(ranges)
        self.table = ids.select("id", "n_ratings", self._code_of("id").alias("code"))

    def encode(self, ratings: DataFrame, id_column: str) -> DataFrame:
        """Replace the ids in ``id_column`` with their codes."""
        return ratings.withColumn(id_column, self._code_of(id_column))

    def _code_of(self, id_column: str) -> Column:
        index_exprs, offset = [], 0
        for low, high in self._ranges:
            index_exprs.append(
                when(
                    col(id_column) <= high, col(id_column).cast("bigint") - low + offset
                )
            )
            offset += high - low + 1
        # Multiplying modulo a prime keeps codes distinct, and breaks up any stride in the ids.
        return (coalesce(*index_exprs, lit(0)) * 1_000_000_007 % CODE_SPACE_SIZE).cast(
            "int"
        )


class DictionaryEncoder:
    """Encodes arbitrary ids using a materialized lookup table."""

    def __init__(self, ids: DataFrame):
        bucketed = ids.select(
            "id", "n_ratings", pmod(xxhash64("id"), lit(BUCKETS)).alias("bucket")
        )
        row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
        code = when(
            row_number <= CODES_PER_BUCKET,
            col("bucket") * CODES_PER_BUCKET + row_number - 1,
        )
        code = code.otherwise(
            raise_error("ALS can't take more than about two billion users or movies.")
        )
        self.table = materialize(
            bucketed.withColumn("code", code.cast("int")).drop("bucket")
        )

    def encode(self, ratings: DataFrame, id_column: str) -> DataFrame:
        """Replace the ids in ``id_column`` with their codes. The result is materialized because ALS reads it twice."""
        encoded = lookup_join(
            ratings, self.table.select(col("id").alias(id_column), "code"), id_column
        )
        return materialize(
            encoded.withColumn(id_column, col("code")).select(*ratings.columns)
        )


def choose_id_encoder(ids: DataFrame) -> RangeEncoder | DictionaryEncoder:
    """Choose the cheaper encoder for a materialized table of ``id`` and ``n_ratings``. Its ``table`` adds ``code``."""
    ranges = (
        ids.groupBy(shiftright("id", 30))
        .agg(F.min("id"), F.max("id"))
        .limit(MAX_ID_RANGES + 1)
        .collect()
    )
    if (
        len(ranges) <= MAX_ID_RANGES
        and sum(high - low + 1 for _, low, high in ranges) <= CODE_SPACE_SIZE
    ):
        return RangeEncoder(ids, [(low, high) for _, low, high in ranges])
    return DictionaryEncoder(ids)
