"""Convert text to sparse vectors, stored as postings: one row of ``id``, ``term`` and ``weight`` per entry.

Unlike ``pyspark.ml``'s vectorizers, postings keep the vocabulary distributed and don't limit its size.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, ln, sqrt

from reelrank.functions.text import words
from reelrank.operators.joins import lookup_join, spread
from reelrank.sources.tables import create_local_table


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's default stop words in a ``word`` column, for callers without a custom list."""
    return create_local_table(
        spark, zip(StopWordsRemover.loadDefaultStopWords(language)), "word string"
    )


def tokenize(
    documents: DataFrame, text_column: str, stop_words: DataFrame
) -> DataFrame:
    """Return one row of ``id`` (the ``item_id``) and ``term`` per token, excluding stop words."""
    texts = spread(documents.select(col("item_id").alias("id"), text_column), "id")
    tokens = texts.select("id", explode(words(col(text_column))).alias("term"))
    return lookup_join(
        tokens, stop_words.select(col("word").alias("term")), "term", "left_anti"
    )


def count_terms(
    documents: DataFrame, text_column: str, stop_words: DataFrame
) -> DataFrame:
    """Count the occurrences of each term in each document, as ``term_count``."""
    return (
        tokenize(documents, text_column, stop_words)
        .groupBy("id", "term")
        .agg(count("*").alias("term_count"))
    )


def vocabulary(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute ``n_occurrences``, document frequency ``df`` and smoothed ``idf`` for each term.

    Empty documents are included in the document count, and a term found in every document has an IDF of 1.
    """
    n_documents = documents.agg(count("*")).scalar()
    term_stats = counts.groupBy("term").agg(
        F.sum("term_count").alias("n_occurrences"), count("*").alias("df")
    )
    return term_stats.withColumn("idf", 1 + ln((1 + n_documents) / (1 + col("df"))))


def l2_normalize(postings: DataFrame) -> DataFrame:
    """Scale each document's positive weights to unit L2 norm, so that dot products are cosine similarities."""
    norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy("id")))
    return postings.withColumn("weight", col("weight") / norm)


def build_count_vectors(counts: DataFrame) -> DataFrame:
    """Build L2-normalized count vectors, for cases where common terms shouldn't be down-weighted."""
    return l2_normalize(counts.withColumn("weight", col("term_count").cast("double")))


def build_tfidf_vectors(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Build L2-normalized TF-IDF vectors, dropping out-of-vocabulary terms."""
    counts_with_idf = lookup_join(counts, vocab.select("term", "idf"), "term")
    return l2_normalize(
        counts_with_idf.withColumn("weight", col("term_count") * col("idf")).drop("idf")
    )


def compute_matrix_shape(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row counting the document-term matrix's rows, empty rows, columns and nonzero entries."""
    n_documents = documents.agg(count("*")).scalar()
    return counts.agg(
        count_distinct("id").alias("n_filled_docs"),
        count_distinct("term").alias("n_terms"),
        count("*").alias("n_entries"),
    ).select(
        n_documents.alias("n_docs"),
        (n_documents - col("n_filled_docs")).alias("n_empty_docs"),
        "n_terms",
        "n_entries",
    )
