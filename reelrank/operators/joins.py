"""Skew-resistant joins and partitioning helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from reelrank.sources.scratch import materialize

BYTES_PER_TASK = 16 * 2**20
SMALLEST_SPLIT_BYTES = 4 * 2**20
# Sampling fraction for hot key detection, raised if needed to cover at least MIN_SAMPLED_BYTES.
HOT_KEY_SAMPLE = 0.01
MIN_SAMPLED_BYTES = 2**20
MIN_SAMPLED_ROWS_PER_LANE = 20

_salt_plan_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], SaltPlan]] = (
    WeakKeyDictionary()
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for stored tables but runs high after joins."""
    return _plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def is_scan(rows: DataFrame) -> bool:
    """Return whether the plan is just a scan with projections or filters, so materializing it would gain nothing."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by an evenly distributed key, with at least one partition per core, before costly per-row work."""
    spark = rows.sparkSession
    partitions_by_size = min(
        input_bytes(rows) // BYTES_PER_TASK, shuffle_partition_count(spark)
    )
    return rows.repartition(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), *key
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its scan to use every core. Larger tables are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        spread(rows, *rows.columns)
        if input_bytes(rows) < cores * SMALLEST_SPLIT_BYTES
        else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that, unlike a random one, is stable on task retry. It separates duplicates across partitions."""
    return F.hash(*rows.columns, spark_partition_id())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough; otherwise hot keys are salted. Detecting them
    takes a pass over ``facts``, or over ``like``, a cheaper table with the same hot keys. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. Fact columns come first, in their original order.
    """
    key = [on] if isinstance(on, str) else list(on)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup = lookup.select(*key)
    can_broadcast = fits_broadcast(lookup)
    if not can_broadcast and (is_semi_or_anti or not is_scan(lookup)):
        # Estimates run high after joins and aggregations, so check the actual size before ruling out a broadcast.
        lookup = materialize(lookup.distinct() if is_semi_or_anti else lookup)
        can_broadcast = fits_broadcast(lookup)
    joined = (
        facts.join(broadcast(lookup), key, how)
        if can_broadcast
        else salted_join(facts, lookup, key, how, like)
    )
    return joined.select(
        *facts.columns, *(name for name in lookup.columns if name not in key)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys in ``facts`` and replicates their lookup rows for each salt value.

    Hot key detection is cached per DataFrame and join key.
    """
    sample_source = facts if like is None else like
    cached_plans = _salt_plan_cache.setdefault(sample_source, {})
    salt_plan = cached_plans[tuple(key)] = cached_plans.get(tuple(key)) or SaltPlan(
        sample_source, key
    )
    return (
        salt_plan.deal(facts)
        .join(salt_plan.repeat(lookup), salt_plan.key, how)
        .drop(SaltPlan.COLUMN)
    )


class SaltPlan:
    """Splits each of a table's hot keys into salt buckets no larger than about one average shuffle partition.

    There are therefore fewer hot keys than partitions. They are detected by sampling, which can affect a join's
    load balance but never its result. Join on ``key``, which includes the salt column if any key is hot.
    """

    COLUMN = "_lane"

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        n_partitions = shuffle_partition_count(rows.sparkSession)
        dtypes = dict(rows.dtypes)
        hash_expr = "xxhash64({})".format(
            ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in key)
        )
        fraction = min(
            max(HOT_KEY_SAMPLE, MIN_SAMPLED_BYTES / (input_bytes(rows) + 1)), 1.0
        )
        counts = (
            rows.selectExpr(f"{hash_expr} AS digest")
            .sample(fraction, seed=0)
            .rollup("digest")
            .count()
        )
        top_keys = dict(
            counts.orderBy(desc("count"), asc_nulls_first("digest"))
            .limit(n_partitions + 1)
            .collect()
        )
        threshold = max(top_keys.pop(None, 0) / n_partitions, MIN_SAMPLED_ROWS_PER_LANE)
        hot_keys = {
            key_hash: math.ceil(count / threshold)
            for key_hash, count in top_keys.items()
            if count > threshold
        }

        self.key = [*key, self.COLUMN] if hot_keys else list(key)
        self._count: Column | None = None
        if hot_keys:
            hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
            salt_counts = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, hot_keys.values()))}))"
            self._count = expr(
                f"if({hash_expr} IN ({hot_hashes}), {salt_counts}[{hash_expr}], 1)"
            )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if self._count is None:
            return rows
        return rows.withColumn(self.COLUMN, pmod(row_salt(rows), self._count))

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if self._count is None:
            return rows
        return rows.withColumn(self.COLUMN, explode(sequence(lit(0), self._count - 1)))
