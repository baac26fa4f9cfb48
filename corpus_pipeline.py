"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages except
the last preserve the ``documents`` schema. Rows with a null ``doc_id`` and duplicate rows are dropped.
Documents with null text are kept and produce no tokens.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.jaccard import drop_near_duplicates
from reelrank.llm.pieces import encode_pieces
from reelrank.llm.queries import SENTENCEPIECE_MODEL_FILE, train_toxicity_model
from reelrank.llm.secrets import redact_secrets
from reelrank.llm.tables import read_corpus_table, resolve_tokenizer_path
from reelrank.llm.toxicity import drop_toxic
from reelrank.session import build_session
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.store import load_or_build_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxic documents and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ``ids`` and add the token count, ``n_tokens``."""
    return encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next one to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_build_table(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
