"""Rating model persistence. Each model is a directory of Parquet user and movie factors plus JSON settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession

from reelrank.operators.als import FACTORS_SCHEMA, AlsSettings, FactorModel
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.store import write_atomically


def save_model(model: FactorModel, path: str) -> None:
    """Write a model atomically to a new directory."""

    def write(staging_dir: SharedPath) -> None:
        model.side("user").write.parquet(f"{staging_dir}/user_factors")
        model.side("movie").write.parquet(f"{staging_dir}/movie_factors")
        (staging_dir / "settings.json").write_json(asdict(model.settings))

    if not write_atomically(SharedPath(model.factors.sparkSession, path), write):
        raise FileExistsError(
            f"{path} already exists, and models are never overwritten."
        )


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a saved model's factors and settings from ``path``."""
    settings = AlsSettings(**SharedPath(spark, f"{path}/settings.json").read_json())
    reader = spark.read.schema(FACTORS_SCHEMA)
    return FactorModel.of(
        reader.parquet(f"{path}/user_factors"),
        reader.parquet(f"{path}/movie_factors"),
        settings,
    )


def load_or_fit_model(
    spark: SparkSession, path: str, fit: Callable[[], FactorModel]
) -> FactorModel:
    """Load the model at ``path``, fitting and saving it first if it doesn't exist."""
    if not SharedPath(spark, path).exists():
        with scratch_scope(spark):
            save_model(fit(), path)
    return load_model(spark, path)
