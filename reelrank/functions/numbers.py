"""Numeric column expressions for ratings, votes and factor vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    rint,
    sqrt,
    substring,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and both infinities. This form supports Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, so that averages ignore them and rankings put them last."""
    return when(is_finite(value), value)


def weighted_rating(
    votes: Column, mean: Column, min_votes: Column, global_mean: Column
) -> Column:
    """Compute the Bayesian average of a movie's rating, with a prior of ``min_votes`` votes at the global mean.

    Return null when both ``votes`` and ``min_votes`` are zero.
    """
    return try_divide(votes * mean + min_votes * global_mean, votes + min_votes)


def rank_key(score: Column) -> Column:
    """Return a sort key with nine-decimal precision, so floating-point summation order can't affect ranks."""
    return rint(score * 1e9)


def dot(left: str, right: str, length: int, start: int = 0) -> Column:
    """Return the dot product of two array columns, or of a slice of them, as a double; null if either is null.

    The sum is unrolled because higher-order functions don't support whole-stage code generation.
    """
    return expr(
        " + ".join(
            f"double({left}[{i}]) * double({right}[{i}])"
            for i in range(start, start + length)
        )
    )


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate the root mean square error over rows with a non-null prediction."""
    error = actual - predicted
    return sqrt(avg(error * error))


def hash_bucket(seed: int, key_columns: list[str], n_buckets: int) -> Column:
    """Assign a deterministic bucket from the seed and key, reproducible in any system with MD5.

    The bucket is the first eight hex digits of the MD5 of ``seed:key:...``, modulo ``n_buckets``.
    """
    digest = md5(concat_ws(":", lit(seed), *key_columns))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets
