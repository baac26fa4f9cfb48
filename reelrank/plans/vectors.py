"""Term vector plans for content-based similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators import terms
from reelrank.operators.joins import union_all
from reelrank.operators.similarity import PlotTfidfModel, metadata_counts
from reelrank.plans.inputs import Inputs


def overview_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term in the plot overviews with its frequencies and inverse document frequency."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.corpus
    return terms.vocabulary(
        terms.count_terms(movies, "overview", inputs.table("stop_words")), movies
    )


def overview_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF vector of each plot overview, one row per term."""
    inputs = Inputs(spark, data_dir)
    return (
        PlotTfidfModel(inputs.corpus, inputs.table("stop_words"))
        .vectors()
        .withColumnRenamed("id", "item_id")
    )


def metadata_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and L2-normalized term counts for each movie's keywords, cast, director and genres."""
    inputs = Inputs(spark, data_dir)
    counts = metadata_counts(inputs.corpus_with_credits(), inputs.table("stop_words"))
    return terms.build_count_vectors(counts).withColumnRenamed("id", "item_id")


def term_matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of the overview and metadata document-term matrices."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.corpus
    stop_words = inputs.table("stop_words")
    matrices = {
        "overview": terms.count_terms(movies, "overview", stop_words),
        "metadata": metadata_counts(inputs.corpus_with_credits(), stop_words),
    }
    return union_all(
        terms.compute_matrix_shape(counts, movies).select(
            lit(name).alias("matrix"), "*"
        )
        for name, counts in matrices.items()
    )
