"""Matrix factorisation model that predicts a rating as the dot product of user and movie factors.

Trained with ``pyspark.ml`` using alternating least squares (ALS) with count-weighted regularisation
(Zhou et al., 2008). Unlike Spark's ALS, it supports 64-bit ids and any number of ratings per id.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from reelrank.concurrency import run_concurrently, map_concurrently
from reelrank.functions.numbers import dot
from reelrank.operators.als_blocks import BlockFit, RatingBlocks
from reelrank.operators.id_codes import choose_id_encoder
from reelrank.operators.joins import lookup_join
from reelrank.operators.ratings import RATING_COLUMNS, append_ratings
from reelrank.sources.scratch import materialize, release
from reelrank.sources.tables import create_empty_table

FACTORS_SCHEMA = "side string, id bigint, n_ratings bigint, factors array<float>"
ID_COLUMNS = {"user": "user_id", "movie": "item_id"}

RATINGS_PER_BLOCK = 20_000_000
# Spark's ALS loads all ratings for an id into one task, so ids above this limit are never passed to it.
MAX_RATINGS_PER_ID = 2_000_000
# Each extra block increases factor replication, so exceed this count only when the data volume requires it.
PARALLEL_BLOCKS = 8
# A hot id's normal equations are shuffled between all block pairs. Above this many ratings per pair, that is cheaper
# than shuffling its users' factors, so the most popular movies are also treated as hot.
RATINGS_PER_BLOCK_PAIR = 100
MAX_POPULAR_MOVIES = 1024


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``blocks`` sets the solver's parallelism and is derived from the data size by default."""

    rank: int = 8
    iterations: int = 10
    reg: float = 0.1
    seed: int = 5
    blocks: int | None = None


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``factors`` has one row per ``side`` ("user" or "movie") and ``id``.

    ``train_rmse`` is the RMSE on the training ratings, if it was computed during fitting.
    """

    factors: DataFrame
    settings: AlsSettings
    train_rmse: float | None = None

    @classmethod
    def of(
        cls, users: DataFrame, movies: DataFrame, settings: AlsSettings
    ) -> FactorModel:
        """Union user and movie factors with a literal ``side``, so filtering on one side prunes the other's scan."""
        factors = users.withColumn("side", lit("user")).unionByName(
            movies.withColumn("side", lit("movie"))
        )
        return cls(factors, settings)

    def side(self, side: str) -> DataFrame:
        """Return the user or movie rows of ``factors``."""
        return self.factors.filter(col("side") == side)

    def vectors(self, side: str) -> DataFrame:
        """Return one side's factors as ``id`` and ``vector`` columns."""
        return self.side(side).select("id", col("factors").alias("vector"))

    def attach_vectors(
        self, rows: DataFrame, *sides: str, how: str = "left"
    ) -> DataFrame:
        """Add ``user_vector``, ``movie_vector`` or both by joining on each side's id column."""
        joined = rows
        for side in sides:
            vectors = self.vectors(side).toDF(ID_COLUMNS[side], f"{side}_vector")
            joined = lookup_join(joined, vectors, ID_COLUMNS[side], how, like=rows)
        return joined

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` and a ``status`` to rows with ``user_id`` and ``item_id``.

        The status is ``scored``, ``unknown_user`` or ``unknown_movie``. The last two have a null prediction.
        """
        status = (
            when(col("user_vector").isNull(), "unknown_user")
            .when(col("movie_vector").isNull(), "unknown_movie")
            .otherwise("scored")
        )
        prediction = dot("user_vector", "movie_vector", self.settings.rank)
        with_vectors = self.attach_vectors(pairs, "user", "movie")
        return with_vectors.select(
            *pairs.columns, status.alias("status"), prediction.alias("prediction")
        )

    def predict_known(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction``, dropping cold-start rows whose user or movie is not in the model."""
        return self.predict(pairs).filter(col("status") == "scored").drop("status")

    def solve(self, ratings: DataFrame, side: str) -> DataFrame:
        """Return least-squares factor rows for one side, holding the other side's factors fixed.

        Ratings with an unknown id on the fixed side are ignored. Normal equations are summed per id
        with a regular aggregation, so hot ids also benefit from partial aggregation before the shuffle.
        """
        rank = self.settings.rank
        reg = self.settings.reg
        other_side = "movie" if side == "user" else "user"
        row_idx, col_idx = np.triu_indices(rank)

        @arrow_udf("array<float>")
        def solve_equations(n_ratings: pa.Array, sums: pa.Array) -> pa.Array:
            totals = sums.flatten().to_numpy().reshape(len(sums), -1)
            gram = np.zeros((len(totals), rank, rank))
            gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = totals[:, rank:]
            gram += reg * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
            factors = (
                np.linalg.solve(gram, totals[:, :rank, None]).astype(np.float32).ravel()
            )
            return pa.ListArray.from_arrays(
                np.arange(0, len(factors) + 1, rank, dtype=np.int32), factors
            )

        with_vectors = self.attach_vectors(ratings, other_side, how="inner").selectExpr(
            f"{ID_COLUMNS[side]} AS id",
            "rating",
            *(f"double({other_side}_vector[{i}]) AS y{i}" for i in range(rank)),
        )
        products = [f"rating * y{i}" for i in range(rank)] + [
            f"y{i} * y{j}" for i, j in zip(row_idx, col_idx)
        ]
        sums = expr(
            "array({})".format(", ".join(f"sum({product})" for product in products))
        )
        equations = with_vectors.groupBy("id").agg(
            count("*").alias("n_ratings"), sums.alias("sums")
        )
        return equations.select(
            lit(side).alias("side"),
            "id",
            "n_ratings",
            solve_equations("n_ratings", "sums").alias("factors"),
        )

    def iterate(self, ratings: DataFrame, iterations: int = 1) -> FactorModel:
        """Return the model after additional ALS iterations, each updating movie factors and then user factors.

        If any user has no factors yet, falls back to aggregations, which shuffle the ratings on every iteration.
        """
        if (
            iterations
            and lookup_join(
                ratings,
                self.side("user").selectExpr("id AS user_id"),
                "user_id",
                "left_anti",
            ).isEmpty()
        ):
            return TrainingSet(ratings).iterate(self, [iterations])[0]
        model, previous_factors = self, []
        for _ in range(iterations):
            movies = materialize(model.solve(ratings, "movie"))
            users = materialize(
                FactorModel(movies, self.settings).solve(ratings, "user")
            )
            release(*previous_factors)
            model = FactorModel.of(users, movies, self.settings)
            previous_factors = [users, movies]
        return model

    def fold_in(self, new_ratings: DataFrame) -> DataFrame:
        """Compute factor rows for users not in the model, holding the movie factors fixed."""
        known_users = self.side("user").select(col("id").alias("user_id"))
        return self.solve(
            lookup_join(new_ratings, known_users, "user_id", "left_anti"), "user"
        )


def stack_by_side(ratings: DataFrame) -> DataFrame:
    """Unpivot each ``rating`` into a user row and a movie row, keyed by ``side`` and ``id``."""
    side_keys = (
        struct(lit(side).alias("side"), col(name).alias("id"))
        for side, name in ID_COLUMNS.items()
    )
    return ratings.select(inline(array(*side_keys)), "rating")


class TrainingSet:
    """Finite ratings, preprocessed once and reused across fits."""

    def __init__(self, ratings: DataFrame):
        self.ratings = ratings.select(*RATING_COLUMNS)
        self._spark = ratings.sparkSession
        per_id = stack_by_side(self.ratings).groupBy("side", "id")
        id_stats = materialize(
            per_id.agg(count("*").alias("n_ratings"), F.sum("rating").alias("total"))
        )
        users = id_stats.filter("side = 'user'")
        movies = id_stats.filter("side = 'movie'")
        user_encoder, movie_encoder, (n_ratings, rating_sum, max_per_id) = (
            run_concurrently(
                self._spark,
                lambda: choose_id_encoder(users),
                lambda: choose_id_encoder(movies),
                id_stats.selectExpr(
                    "sum(n_ratings) div 2", "sum(total) / 2", "max(n_ratings)"
                ).first,
            )
        )
        self._codes = {"user": user_encoder, "movie": movie_encoder}
        self._ids = id_stats
        self._has_hot_id = (max_per_id or 0) > MAX_RATINGS_PER_ID
        self.size: int = n_ratings or 0
        self.mean_rating: float | None = rating_sum / n_ratings if n_ratings else None

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Fit a model. The result is deterministic for the same ratings and settings.

        If there is a hot id, Spark's ALS only provides the seeded initial factors. Equivalent iterations then
        run in the block solver, which distributes that id's ratings across blocks.
        """
        if not self.size:
            return FactorModel(
                create_empty_table(self._spark, FACTORS_SCHEMA), settings
            )
        if self._has_hot_id:
            return self.iterate(
                FactorModel(self._start(settings), settings), [settings.iterations]
            )[0]

        encoded = self.ratings
        for side, id_column in ID_COLUMNS.items():
            encoded = self._codes[side].encode(encoded, id_column)
        als_model = self._solver(settings, settings.iterations).fit(encoded)
        return FactorModel.of(
            *map_concurrently(
                self._spark, partial(self._decode, als_model), ID_COLUMNS
            ),
            settings,
        )

    def fit_grid(
        self, ranks: Sequence[int], regs: Sequence[float], settings: AlsSettings
    ) -> list[FactorModel]:
        """Fit a model per rank and regularisation pair. Block solver fits share rating blocks and initial factors."""
        grid = [replace(settings, rank=rank, reg=reg) for rank in ranks for reg in regs]
        if not self._has_hot_id or not settings.iterations:
            return map_concurrently(self._spark, self.fit, grid)
        initial_factors = map_concurrently(
            self._spark, lambda rank: self._start(replace(settings, rank=rank)), ranks
        )
        models = [
            FactorModel(initial_factors[ranks.index(candidate.rank)], candidate)
            for candidate in grid
        ]
        with closing(self._blocks(settings)) as blocks:
            results = map_concurrently(
                self._spark, partial(self._steps, blocks, [settings.iterations]), models
            )
        return [model for (model,) in results]

    def iterate(
        self, model: FactorModel, snapshot_iters: Collection[int]
    ) -> list[FactorModel]:
        """Return a snapshot at each iteration count (ascending), starting from a model with factors for every user."""
        settings = model.settings
        models = [model] if 0 in snapshot_iters else []
        if not self.size or not any(snapshot_iters):
            return models + [
                FactorModel(create_empty_table(self._spark, FACTORS_SCHEMA), settings)
                for i in snapshot_iters
                if i
            ]
        with closing(self._blocks(settings)) as blocks:
            return models + self._steps(blocks, snapshot_iters, model)

    def _steps(
        self, blocks: RatingBlocks, snapshot_iters: Collection[int], model: FactorModel
    ) -> list[FactorModel]:
        settings, models, users = model.settings, [], None
        with closing(BlockFit(blocks, settings.rank, settings.reg)) as fit:
            for iteration in range(1, max(snapshot_iters) + 1):
                movies = (
                    fit.start(model.side("user"))
                    if users is None
                    else fit.solve("movie", users)
                )
                if iteration not in snapshot_iters:
                    users = fit.solve("user", movies)
                    continue
                users = fit.cache(fit.solve("user", fit.cache(movies), measure=True))
                factors = {
                    side: materialize(
                        fit.factors(side, factor_blocks).select(
                            lit(side).alias("side"), "*"
                        )
                    )
                    for side, factor_blocks in {"movie": movies, "user": users}.items()
                }
                snapshot = FactorModel.of(factors["user"], factors["movie"], settings)
                models.append(
                    replace(
                        snapshot,
                        train_rmse=math.sqrt(
                            fit.squared_error("user", users) / self.size
                        ),
                    )
                )
        return models

    def _start(self, settings: AlsSettings) -> DataFrame:
        """Return the seeded initial user factors from Spark's ALS."""
        dummy_ratings = self._codes["user"].table.selectExpr(
            "code AS user_id", "code AS item_id", "0F AS rating"
        )
        return self._decode(self._solver(settings, 0).fit(dummy_ratings), "user")

    def _blocks(self, settings: AlsSettings) -> RatingBlocks:
        min_blocks = min(PARALLEL_BLOCKS, self._balanced_blocks())
        n_blocks = settings.blocks or max(
            min_blocks, math.ceil(self.size / RATINGS_PER_BLOCK)
        )
        return RatingBlocks(self.ratings, n_blocks, self._hot(n_blocks))

    def _hot(self, n_blocks: int) -> dict[str, dict[int, int]]:
        """Return rating counts by side and id for hot ids, whose ratings are split across blocks."""
        popular = self._ids.filter(
            f"side = 'movie' AND n_ratings > {RATINGS_PER_BLOCK_PAIR * n_blocks**2}"
        )
        popular = popular.orderBy(desc("n_ratings"), "id").limit(MAX_POPULAR_MOVIES)
        hot_counts = {side: {} for side in ID_COLUMNS}
        for row in (
            self._ids.filter(col("n_ratings") > MAX_RATINGS_PER_ID)
            .union(popular)
            .collect()
        ):
            hot_counts[row.side][row.id] = row.n_ratings
        return hot_counts

    def _decode(self, als_model: ALSModel, side: str) -> DataFrame:
        factors = (
            als_model.userFactors if side == "user" else als_model.itemFactors
        ).toDF("code", "factors")
        decoded = self._codes[side].table.join(factors, "code")
        return materialize(
            decoded.select(lit(side).alias("side"), "id", "n_ratings", "factors")
        )

    def _balanced_blocks(self) -> int:
        # More blocks increase parallelism, but also factor replication in every shuffle.
        return 2 ** max(0, round(math.log2(self.size / 50_000) / 2))

    def _solver(self, settings: AlsSettings, iterations: int) -> ALS:
        n_blocks = settings.blocks or max(
            self._balanced_blocks(), math.ceil(self.size / RATINGS_PER_BLOCK)
        )
        return ALS(
            userCol="user_id",
            itemCol="item_id",
            ratingCol="rating",
            rank=settings.rank,
            maxIter=iterations,
            regParam=settings.reg,
            seed=settings.seed,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
        )


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit an ALS model on finite ratings."""
    return TrainingSet(ratings).fit(settings)


def retrain_with(
    ratings: DataFrame, new_ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit a model from scratch on the existing and new ratings combined."""
    return train_als(append_ratings(ratings, new_ratings), settings)
