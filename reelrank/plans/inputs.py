"""Input tables, models and indexes shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.als import FactorModel, retrain_with, train_als
from reelrank.operators.catalog import credited, join_credits, requested_movies
from reelrank.operators.joins import spread
from reelrank.operators.ratings import finite_ratings, movies_with_min_ratings
from reelrank.operators.similarity import ContentIndex, metadata_index, plot_index
from reelrank.sources.models import load_or_fit_model
from reelrank.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Accessors for the source tables in ``data_dir`` and the job inputs derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a source table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def ratings(self) -> DataFrame:
        """Return the historical ratings, filtered to finite values."""
        return finite_ratings(self.table("ratings"))

    def new_ratings(self) -> DataFrame:
        """Return the ratings from incremental batches, filtered to finite values."""
        return finite_ratings(self.table("new_ratings"))

    @cached_property
    def corpus(self) -> DataFrame:
        """The movie corpus for content-based jobs: catalog rows with matching credits."""
        return credited(self.table("movie_catalog"), self.table("movie_credits"))

    def corpus_with_credits(self) -> DataFrame:
        """Return the corpus joined with its cast and crew."""
        return join_credits(self.table("movie_catalog"), self.table("movie_credits"))

    def requested(self) -> DataFrame:
        """Return the IDs of corpus movies that match a title request, as ``query_id``."""
        return requested_movies(self.corpus, self.table("title_requests"))

    def rating_requests(self) -> DataFrame:
        """Return the rating prediction requests, deduplicated to remove retries."""
        return (
            self.table("score_requests")
            .select("request_id", "user_id", "item_id")
            .distinct()
        )

    def export_files(
        self, kind: str, export_table: str = "metadata_files"
    ) -> DataFrame:
        """Return the ``catalog`` or ``credits`` files from an export table."""
        files = self.table(export_table)
        return spread(files.filter(files["kind"] == kind), "file_name")

    def model(self, model_dir: str | None = None) -> FactorModel:
        """Fit an ALS model on the historical ratings. If ``model_dir`` is set, fit once and reuse the saved model."""
        if model_dir is None:
            return train_als(self.ratings())
        return load_or_fit_model(self.spark, model_dir, self.model)

    def retrained_model(self, model_dir: str | None = None) -> FactorModel:
        """Fit an ALS model on the historical and new ratings combined.

        If ``model_dir`` is set, fit once and reuse the saved model.
        """
        if model_dir is None:
            return retrain_with(self.ratings(), self.new_ratings())
        return load_or_fit_model(self.spark, model_dir, self.retrained_model)

    def candidates(self) -> DataFrame:
        """Return the movies in the ``movies`` table with enough historical ratings to be recommended."""
        return movies_with_min_ratings(self.ratings(), self.table("movies"))

    def plot_index(self) -> ContentIndex:
        """Build a similarity index of the corpus from plot overviews."""
        return plot_index(self.corpus, self.table("stop_words"))

    def metadata_index(self) -> ContentIndex:
        """Build a similarity index of the corpus from keywords, cast, director and genres."""
        return metadata_index(self.corpus_with_credits(), self.table("stop_words"))

    def index(self, by: str) -> ContentIndex:
        """Build the ``overview`` or ``metadata`` similarity index of the corpus."""
        return {"overview": self.plot_index, "metadata": self.metadata_index}[by]()
