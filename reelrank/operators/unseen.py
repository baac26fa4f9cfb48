"""Select each user's top unseen items from a shared ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from reelrank.operators.joins import lookup_join, spread
from reelrank.operators.ranking import top_k
from reelrank.sources.scratch import materialize

PAGE_LENGTH = 1024


def top_k_unseen(
    users: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` unseen rows of ``ranking``, with a ``rank``, for each distinct row of ``users``.

    ``ranking`` gives each ``item_id`` a 1-based ``position``. With ``by``, it contains one ranking per group
    and is joined to ``users`` on those columns. ``seen`` contains ``(user_id, item_id)`` pairs.

    To avoid a cross join with the full ranking, this collects each user's seen positions on the first page
    and takes the lowest positions missing from that set. Later pages are searched only for the few users
    who have seen nearly all of the first.
    """
    user_keys = ["user_id", *by]
    seen = seen.select("user_id", "item_id")
    if by:
        seen = lookup_join(seen, users.select(*user_keys), "user_id")
    first_page = ranking.filter(col("position") <= PAGE_LENGTH)
    seen_on_first_page = lookup_join(
        seen, first_page.select(*by, "item_id", "position"), [*by, "item_id"]
    )
    seen_positions = seen_on_first_page.groupBy(*user_keys).agg(
        collect_set("position").alias("taken")
    )
    user_history = (
        users.select(*user_keys)
        .join(seen_positions, user_keys, "left")
        .withColumn("taken", coalesce("taken", array()))
    )
    user_history = materialize(user_history)

    depth = size("taken").cast("bigint") + k
    unseen_positions = F.slice(array_except(sequence(lit(1), depth), "taken"), 1, k)
    top_positions = spread(
        user_history.filter(depth <= PAGE_LENGTH), *user_keys
    ).select(*user_keys, posexplode(unseen_positions))
    top_positions = top_positions.select(
        *user_keys, (col("pos") + 1).alias("rank"), col("col").alias("position")
    )
    recs = lookup_join(top_positions, first_page, [*by, "position"])
    heavy_users = user_history.filter(depth > PAGE_LENGTH).select(*user_keys)
    if not heavy_users.isEmpty():
        fallback_positions = _top_k_unseen_beyond_first_page(
            heavy_users, ranking.select(*by, "item_id", "position"), seen, k, by
        )
        recs = recs.unionByName(
            lookup_join(fallback_positions, ranking, [*by, "position"])
        )
    return recs.drop("position")


def _top_k_unseen_beyond_first_page(
    users: DataFrame, ranking: DataFrame, seen: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Return each user's first k unseen positions. With n items seen, only the first n + k need scanning."""
    user_keys = users.columns
    seen_positions = lookup_join(
        lookup_join(seen, users, user_keys, "left_semi"), ranking, [*by, "item_id"]
    )
    seen_positions = materialize(
        seen_positions.select(*user_keys, "position").distinct()
    )
    depths = users.join(seen_positions.groupBy(*user_keys).count(), user_keys, "left")
    depths = depths.withColumn("depth", coalesce("count", lit(0)) + k)
    pages = depths.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(PAGE_LENGTH)))
    )
    page_positions = sequence(
        "start", least(col("start") + PAGE_LENGTH - 1, col("depth"))
    )
    positions = pages.repartition(*user_keys, "start").select(
        *user_keys, explode(page_positions).alias("position")
    )
    return materialize(
        top_k(
            positions.join(seen_positions, [*user_keys, "position"], "left_anti"),
            ["position"],
            k,
            user_keys,
        )
    )
