"""URL classification using a curated allow/block list, falling back to association rules mined from labelled URLs.

Only Spark built-ins are used: FP-growth finds the frequent token itemsets, and a join on each rule's rarest token
acts as an inverted index for matching. URLs with too many tokens for FP-growth use a level-wise (Apriori) search.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from reelrank.operators.joins import lookup_join, union_all
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import create_empty_table

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = (
    "tokens array<string>, index_token string, support double, confidence double"
)
# FP-growth enumerates every subset of a frequent itemset, so wider baskets use a search that stops at minimal rules.
MAX_FP_GROWTH_TOKENS = 8


class ListRule(NamedTuple):
    """An allow/block rule for a lowercase host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase alphabetic tokens, prefixed with their component, e.g. ``host:shop``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_urls: int = 3,
) -> DataFrame:
    """Mine the minimal token itemsets that predict blocking, from ``url`` and boolean ``blocked`` columns.

    A rule's ``support`` is the fraction of labelled URLs that contain its ``tokens`` and are blocked; at least
    ``min_urls`` such URLs are required. Its ``confidence`` is the blocked fraction of the URLs with those tokens.
    Rows with nulls are dropped and URLs are deduplicated, counting as blocked if any of their rows is blocked.

    The search is exhaustive regardless of how many tokens a URL has. A token that is a rule by itself cannot be
    part of another minimal rule, so only the remaining tokens are combined.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(bool_or("blocked").alias("blocked"))
    )
    urls = materialize(urls.withColumn("held", tokenize_url(col("url"))))
    n_urls, n_blocked = urls.agg(count("*"), count_if("blocked")).first()
    min_count = max(min_support * n_urls, min_urls, 1)
    if n_blocked < min_count:
        return create_empty_table(labelled.sparkSession, RULES_SCHEMA)

    confidence = col("n_blocked") / col("n_urls")
    is_frequent = col("n_blocked") >= min_count
    is_confident = confidence >= min_confidence

    def select_rules(counts: DataFrame) -> DataFrame:
        return counts.filter(is_frequent & is_confident).select(
            "tokens",
            "index_token",
            (col("n_blocked") / n_urls).alias("support"),
            confidence.alias("confidence"),
        )

    postings = urls.select("url", "blocked", explode("held").alias("token"))
    frequent_tokens = materialize(
        postings.groupBy("token").agg(*_url_counts()).filter(is_frequent)
    )
    singletons = frequent_tokens.withColumn("tokens", array("token")).withColumnRenamed(
        "token", "index_token"
    )
    baskets = lookup_join(
        postings.filter("blocked"), frequent_tokens.filter(~is_confident), "token"
    ).groupBy("url")
    baskets = baskets.agg(sort_array(collect_list("token")).alias("held")).drop("url")
    baskets = materialize(baskets.filter(size("held") > 1))
    is_wide = size("held") > MAX_FP_GROWTH_TOKENS
    n_narrow, n_wide = baskets.agg(count_if(~is_wide), count_if(is_wide)).first()

    # An itemset either occurs in a wide basket or gets all of its support from narrow baskets.
    itemset_counts = [singletons]
    if n_narrow >= min_count:
        model = FPGrowth(itemsCol="held", minSupport=(min_count - 0.5) / n_narrow).fit(
            baskets.filter(~is_wide)
        )
        itemsets = model.freqItemsets.filter(size("items") > 1).select(
            array_sort("items").alias("tokens")
        )
        itemset_counts.append(_count_itemsets(itemsets, urls, frequent_tokens))
    if n_wide:
        wide_baskets = materialize(baskets.filter(is_wide).distinct())
        frontier = singletons.filter(~is_confident)
        while not frontier.isEmpty():
            level = _count_itemsets(
                _extend_itemsets(frontier, wide_baskets), urls, frequent_tokens
            )
            # A token that excludes no unblocked URL is redundant, so the itemset cannot lead to a minimal rule.
            reduces_false_positives = col("n_urls") - col("n_blocked") < col(
                "fewest_clean"
            )
            level = materialize(
                level.filter(is_frequent & reduces_false_positives).drop("fewest_clean")
            )
            itemset_counts.append(level)
            frontier = level.filter(~is_confident)

    rules = materialize(select_rules(union_all(itemset_counts)).distinct())
    redundant = _match_rules(rules.select(col("tokens").alias("held")), rules).filter(
        col("held") != col("tokens")
    )
    return materialize(
        rules.join(redundant.select(col("held").alias("tokens")), "tokens", "left_anti")
    )


def _url_counts() -> tuple[Column, Column]:
    return count("*").alias("n_urls"), count_if("blocked").alias("n_blocked")


def _count_itemsets(
    itemsets: DataFrame, urls: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return each itemset with its rarest token and the total and blocked counts of the URLs that contain it."""
    exploded = materialize(itemsets.withColumn("token", explode("tokens")))
    rarest_token = min_by("token", struct("n_urls", "token")).alias("index_token")
    candidates = (
        lookup_join(exploded, frequent_tokens, "token")
        .groupBy(*itemsets.columns)
        .agg(rarest_token)
    )
    return (
        _match_rules(urls, candidates).groupBy(*candidates.columns).agg(*_url_counts())
    )


def _extend_itemsets(frontier: DataFrame, baskets: DataFrame) -> DataFrame:
    """Generate the candidate (k+1)-itemsets that occur in a basket and whose k-subsets are all in ``frontier``.

    ``fewest_clean`` is the minimum number of unblocked URLs across those subsets.
    """
    next_tokens = F.filter("held", lambda token: token > array_max("tokens"))
    candidates = _match_rules(baskets, frontier).select(
        "tokens", explode(next_tokens).alias("token")
    )
    candidates = candidates.select(
        array_append("tokens", col("token")).alias("longer")
    ).distinct()
    subsets = transform("longer", lambda token: array_remove("longer", token))
    parents = lookup_join(
        candidates.withColumn("tokens", explode(subsets)), frontier, "tokens"
    ).groupBy("longer")
    min_unblocked = F.min(col("n_urls") - col("n_blocked")).alias("fewest_clean")
    pruned = parents.agg(count("*").alias("n_subsets"), min_unblocked).filter(
        col("n_subsets") == size("longer")
    )
    return pruned.select(col("longer").alias("tokens"), "fewest_clean")


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``held`` tokens."""
    probes = baskets.withColumn("index_token", explode("held"))
    return lookup_join(probes, rules, "index_token").filter(
        size(array_except("tokens", "held")) == 0
    )


def classify_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``page_id`` and ``url`` row, returning its ``host``, ``path``, ``verdict`` and matching rule.

    The longest matching list rule takes precedence and is reported in ``rule``; ties go to the first one listed.
    Otherwise the page is blocked if a mined rule matches, and the highest-confidence match is reported in
    ``mined_rule`` and ``confidence``. All other pages are allowed, including null URLs and those without ``://``.
    """
    url = col("url")
    host = col("host")
    path = col("path")

    def match_list_rule(rule: ListRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(list_rules, key=lambda rule: -len(rule.host + rule.path))
    entry = coalesce(
        *map(match_list_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    parsed = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    parsed = parsed.withColumn("entry", entry)

    unlisted = parsed.filter(col("entry").isNull()).select(
        url, tokenize_url(url).alias("held")
    )
    best_rule = F.max(struct("confidence", array_join("tokens", " ").alias("rule")))
    blocked = (
        _match_rules(unlisted, mined_rules).groupBy(url).agg(best_rule.alias("mined"))
    )
    mined_verdict = when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return lookup_join(parsed, blocked, "url", "left").select(
        "page_id",
        host,
        path,
        "entry.rule",
        coalesce("entry.verdict", mined_verdict).alias("verdict"),
        col("mined.rule").alias("mined_rule"),
        "mined.confidence",
    )
