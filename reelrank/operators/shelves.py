"""Build a home page of recommendation shelves for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from reelrank.functions.numbers import is_finite
from reelrank.operators import charts
from reelrank.operators.als import FactorModel
from reelrank.operators.catalog import attach_titles
from reelrank.operators.joins import lookup_join, union_all
from reelrank.operators.ranking import score_desc_order, top_k, with_row_numbers
from reelrank.operators.ratings import MIN_LIKED_RATING, USER_ITEM_KEYS, latest_per_pair
from reelrank.operators.recommend import top_predicted
from reelrank.operators.similarity import ContentIndex
from reelrank.operators.unseen import top_k_unseen
from reelrank.sources.scratch import materialize

SHELF_LENGTH = 10
# Neighbors fetched per shelf slot for each seed movie, shared by all users with that seed.
SHARED_NEIGHBORS_PER_SLOT = 3


class HomePageBuilder:
    """Builds shelves for a set of ``user_id`` values from their finite, timestamped ratings.

    Each shelf excludes movies that the user has rated or that appear on an earlier shelf, and backfills
    with the next best. A shelf is short only when it runs out of candidates.
    """

    def __init__(
        self, users: DataFrame, ratings: DataFrame, shelf_length: int = SHELF_LENGTH
    ):
        self._users = materialize(users.distinct())
        self._ratings = ratings
        self._length = shelf_length
        self._shelves: list[DataFrame] = []

    def add_personal_picks(self, model: FactorModel, candidates: DataFrame) -> None:
        """Add a shelf of the candidates with the highest predicted ratings."""
        recs = top_predicted(
            model, candidates, self._taken(), self._users, self._length
        )
        self._add("personal_picks", recs.withColumnRenamed("prediction", "score"))

    def add_because_you_liked(self, plot_index: ContentIndex) -> None:
        """Add a shelf of movies with plots most similar to the user's latest liked movie, given in ``because_of``."""
        ratings_with_plots = lookup_join(
            self._ratings,
            plot_index.vectors.withColumnRenamed("id", "item_id"),
            "item_id",
            "left_semi",
        )
        liked = latest_per_pair(ratings_with_plots).filter(
            col("rating") >= MIN_LIKED_RATING
        )
        latest_liked = top_k(
            liked, [desc_nulls_last("ts"), desc("rating"), "item_id"], 1, ["user_id"]
        )
        seeds = materialize(
            latest_liked.select("user_id", col("item_id").alias("query_id"))
        )

        neighbors = plot_index.neighbors(
            seeds.select("query_id").distinct(),
            SHARED_NEIGHBORS_PER_SLOT * self._length,
        )
        neighbors = neighbors.filter(col("similarity") > 0).toDF(
            "query_id", "position", "item_id", "score"
        )
        recs = materialize(
            top_k_unseen(
                seeds, materialize(neighbors), self._taken(), self._length, ["query_id"]
            )
        )

        # Fall back to a per-user search when the shared neighbors don't fill the shelf.
        full_shelf_users = recs.filter(col("rank") == self._length).select("user_id")
        fallback_seeds = materialize(
            seeds.join(full_shelf_users, "user_id", "left_anti")
        )
        fallback_recs = plot_index.closest_to_liked(
            fallback_seeds.toDF(*USER_ITEM_KEYS), self._taken(), self._length
        ).join(fallback_seeds, "user_id")
        recs = recs.join(fallback_seeds, "user_id", "left_anti").unionByName(
            fallback_recs
        )
        self._add("because_you_liked", recs.withColumnRenamed("query_id", "because_of"))

    def add_segment_chart(self, profiles: DataFrame, movies: DataFrame) -> None:
        """Add a shelf from the vote-weighted chart for the user's gender and age band."""
        segments = charts.user_segments(profiles)
        votes = materialize(charts.segment_votes(self._ratings, profiles, movies))
        chart = charts.qualified_movies(
            votes,
            charts.compute_thresholds(votes, charts.SEGMENT_COLUMNS),
            charts.SEGMENT_COLUMNS,
        )
        ranking = with_row_numbers(
            chart.select(*charts.SEGMENT_COLUMNS, "item_id", "score"),
            score_desc_order("score"),
            charts.SEGMENT_COLUMNS,
        )
        members = segments.join(self._users, "user_id", "left_semi")
        self._add(
            "segment_chart",
            top_k_unseen(
                members, ranking, self._taken(), self._length, charts.SEGMENT_COLUMNS
            ),
        )

    def add_trending(self, catalog: DataFrame) -> None:
        """Add a shelf of the most popular movies for every user, including cold-start users."""
        popular = catalog.filter(is_finite(col("popularity"))).select(
            "item_id", col("popularity").alias("score")
        )
        ranking = with_row_numbers(popular, score_desc_order("score"))
        self._add(
            "trending", top_k_unseen(self._users, ranking, self._taken(), self._length)
        )

    def pages(self, movies: DataFrame | None = None) -> DataFrame:
        """Return all shelves added so far, numbered in page order, with ``title`` if ``movies`` is given."""
        if movies is None:
            return union_all(self._shelves)
        # Most shelves have few distinct movies. If their titles can be broadcast, the far larger shelf needs no shuffle.
        titles = materialize(movies.select("item_id", "title"))
        return union_all(
            attach_titles(shelf, lookup_join(titles, shelf, "item_id", "left_semi"))
            for shelf in self._shelves
        )

    def _taken(self) -> DataFrame:
        return union_all(
            df.select(*USER_ITEM_KEYS) for df in [self._ratings, *self._shelves]
        )

    def _add(self, name: str, recs: DataFrame) -> None:
        seed_id = (
            col("because_of")
            if "because_of" in recs.columns
            else lit(None).cast("bigint")
        )
        shelf_columns = [
            lit(len(self._shelves) + 1).alias("shelf_no"),
            lit(name).alias("shelf"),
        ]
        shelf = recs.select(
            "user_id",
            *shelf_columns,
            "rank",
            "item_id",
            "score",
            seed_id.alias("because_of"),
        )
        self._shelves.append(materialize(shelf))
