from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from reelrank.llm.queries import URL_LIST, url_verdicts
from reelrank.llm.urls import classify_urls, mine_block_rules
from reelrank.sources.tables import create_local_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def pages(spark, urls):
    return with_clashing_columns(
        create_local_table(spark, enumerate(urls), "page_id bigint, url string")
    )


@pytest.fixture(scope="module")
def labels() -> dict[str, bool]:
    """Generate synthetic URLs blocked on ``host:jackpot`` or ``host:free`` plus ``path:win``, with 3% label noise."""
    rng, labels = random.Random(8), {}
    for i in range(600):
        host = rng.sample(["free", "news", "shop", "wiki", "mail", "jackpot"], 2)
        path = rng.choice(["win", "faq", "map"])
        is_blocked = "jackpot" in host or "free" in host and path == "win"
        labels[f"http://{'-'.join(host)}.test/{path}/{i}"] = is_blocked != (
            rng.random() < 0.03
        )
    return labels


@pytest.fixture(scope="module")
def rules(spark, labels):
    rows = [
        *labels.items(),
        *labels.items(),
        (None, True),
        ("http://jackpot.test/", None),
    ]
    return mine_block_rules(
        create_local_table(spark, rows, LABELLED_URL_SCHEMA), min_support=0.01
    )


def test_mined_rules_match_brute_force(labels, rules):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in labels.items():
        *host, path = re.findall("[a-z]+", url)[1:]
        tokens = sorted([*(f"host:{word}" for word in host), f"path:{path}"])
        for itemset in (
            subset for size in range(1, 5) for subset in combinations(tokens, size)
        ):
            total_counts[itemset] += 1
            blocked_counts[itemset] += is_blocked
    candidates = [
        itemset
        for itemset in total_counts
        if blocked_counts[itemset] >= 6
        and blocked_counts[itemset] >= 0.8 * total_counts[itemset]
    ]
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert sorted(minimal_itemsets) == [("host:free", "path:win"), ("host:jackpot",)]
    expected = [
        (
            [*itemset],
            blocked_counts[itemset] / 600,
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal_itemsets
    ]
    assert_rows(rules.drop("index_token"), expected)


def test_uses_longest_list_match_and_falls_back_to_mined_rules(
    spark, rules, no_broadcast
):
    cases = [
        (None, "", "", None, "allow"),
        ("jackpot.org/x", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/A?x=/y#z",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("x://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://jackpot.org/", "jackpot.org", "/", "org/", "allow"),
        ("x://jackpot.org?/", "jackpot.org", "", None, "block"),
        (
            "x://É.com:80/de/\nx://com/de/",
            "É.com:80",
            "/de/\nx://com/de/",
            None,
            "allow",
        ),
        ("x://com/de/", "com", "/de/", "com/de/", "block"),
        (
            "x://free.net/" + "a/" * 50_000 + "win",
            "free.net",
            "/" + "a/" * 50_000 + "win",
            None,
            "block",
        ),
        ("x://win.net/free", "win.net", "/free", None, "allow"),
    ] * 2
    result = classify_urls(pages(spark, [case[0] for case in cases]), URL_LIST, rules)
    assert_rows(
        result.drop("mined_rule", "confidence"),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )


def test_urls_with_many_tokens_avoid_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"x://bad.test/{path}/{i}", True) for i in range(20)]
    assert (
        mine_block_rules(create_local_table(spark, rows, LABELLED_URL_SCHEMA)).count()
        == 66
    )


def test_mines_low_confidence_token_combination_despite_higher_confidence_tokens(spark):
    # Synthetic URLs. The template tokens have higher individual confidence, but only free + win + now meets the threshold.
    template = "/".join(a + b for a in "abcdefgh" for b in "abcde")
    paths = [(f"{template}/free/win/now", True)] * 2 + [("free/win/now", True)] * 2
    paths += [(template, True)] * 4 + [(template, False)] * 3
    paths += [(pair, False) for pair in ("free/win", "free/now", "win/now")] * 5
    rows = [
        (f"x:///{path}/{i}", is_blocked) for i, (path, is_blocked) in enumerate(paths)
    ]
    mined_rules = mine_block_rules(create_local_table(spark, rows, LABELLED_URL_SCHEMA))
    assert_rows(
        mined_rules.drop("index_token"),
        [(["path:free", "path:now", "path:win"], 4 / len(rows), 1.0)],
    )


def test_only_url_list_applies_without_labels(spark):
    empty_rules = mine_block_rules(create_local_table(spark, [], LABELLED_URL_SCHEMA))
    assert_rows(
        classify_urls(pages(spark, ["x://a.b/"]), [], empty_rules),
        [(0, "a.b", "/", None, "allow", None, None)],
    )
    assert classify_urls(pages(spark, []), URL_LIST, empty_rules).isEmpty()


def test_mined_rules_classify_unlisted_sample_urls(spark, sample_dir):
    unlisted = url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    assert {row.verdict for row in unlisted if "-" not in row.host} == {"allow"}
    assert any(row.verdict == "block" and row.confidence >= 0.8 for row in unlisted)
