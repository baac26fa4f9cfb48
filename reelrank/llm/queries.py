"""Predefined reports. Each runs one operator with its production settings over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    avg,
    col,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
)

from reelrank.llm import (
    decontamination,
    embeddings,
    jaccard,
    paragraphs,
    pieces,
    substrings,
    token_counts,
    toxicity,
    urls,
)
from reelrank.llm.tables import read_corpus_table, resolve_tokenizer_path
from reelrank.operators.joins import lookup_join

URL_LIST = (
    urls.ListRule(urls.ALLOW, "org", "/"),
    urls.ListRule(urls.BLOCK, "example.org", "/es/"),
    urls.ListRule(urls.BLOCK, "example.org", "/en/1"),
    urls.ListRule(urls.ALLOW, "com", "/fr/"),
    urls.ListRule(urls.BLOCK, "com", "/de/"),
)
# Words that mark a host as an advertising, gambling, drug, pornography or spam site.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)
CONTEXT_LIMITS = tuple(2**power for power in range(7, 21))
LENGTH_QUANTILES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    return jaccard.NgramJoin(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    ).groups()


def paragraph_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics when only the first occurrence of each paragraph is kept."""
    return paragraphs.dedup_paragraphs(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_repeated",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        "kept_in",
        sha2("text", 256).alias("kept_sha256"),
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all duplicate substrings of at least 200 bytes."""
    return substrings.dedup_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, verbatim or paraphrased."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit a model on the training split. Non-toxic labels are only used to estimate the class prior."""
    train_docs = docs.filter(~is_held_out())
    train_labels = (
        labels.select("doc_id", "toxic")
        .distinct()
        .join(train_docs, "doc_id", "left_semi")
    )
    prior = train_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return toxicity.fit_toxicity(train_docs, train_labels.filter("toxic = 1"), prior)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for testing."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from the labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    mined_rules = urls.mine_block_rules(
        labelled_urls(pages, read_corpus_table(spark, data_dir, "labels"))
    )
    return urls.classify_urls(pages, URL_LIST, mined_rules)


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label a URL as blocked if its host has an abuse word, else by the toxicity of the ``doc_id`` in its path."""
    url = col("url")
    doc_id = regexp_extract(
        urls.extract_path(url), r"/([0-9]+)(?:/|\.html)?$", 1
    ).try_cast("long")
    is_abusive = arrays_overlap(
        urls.tokenize_url(url), lit([f"host:{word}" for word in ABUSE_WORDS])
    )
    labelled = lookup_join(
        pages.select(url, doc_id.alias("doc_id")),
        labels.select("doc_id", "toxic"),
        "doc_id",
        "left",
    )
    return labelled.select(url, (is_abusive | (col("toxic") == 1)).alias("blocked"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def token_budget(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token length histogram, with the corpus size retained at each length and common context limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    lengths = token_counts.token_lengths(
        docs, resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    return token_counts.context_limit_stats(
        token_counts.length_histogram(lengths), CONTEXT_LIMITS, LENGTH_QUANTILES
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode_pieces(
        docs,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
        decode=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
