from __future__ import annotations

import random
from collections import Counter

import pytest

from reelrank.llm.paragraphs import (
    dedup_paragraphs,
    find_duplicate_paragraphs,
    tune_bands,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    min_node_by_component,
    random_text,
    shingle_set,
    similar_pairs,
)
from tests.support import assert_rows


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1.0])
def test_lsh_bands_meet_target_recall_within_hash_budget(similarity):
    bands, rows_per_band = tune_bands(similarity, 0.995, 64)
    assert (
        bands * rows_per_band <= 64
        and 1 - (1 - similarity**rows_per_band) ** bands >= 0.995
    )


def test_duplicate_line_clusters_match_brute_force(spark):
    rng = random.Random(6)
    templates = [random_text(rng, 100) for _ in range(25)]
    lines = [
        apply_random_edits(rng, template, rng.randint(0, 3))
        for template in templates * 3 + templates[:1] * 60
    ]
    rows = [(doc_id, f"title\n{line}\nend") for doc_id, line in enumerate(lines)]
    shingle_sets = {doc_id: shingle_set(line, 5) for doc_id, line in enumerate(lines)}
    roots = min_node_by_component(shingle_sets, similar_pairs(shingle_sets, 80))
    component_sizes = Counter(roots.values())

    result = find_duplicate_paragraphs(documents(spark, rows)).collect()
    full_line_matches = [
        row
        for row in result
        if (row.start, row.end) == (6, 6 + len(lines[row.doc_id].encode()))
    ]
    expected = [
        (doc_id, root, doc_id != root)
        for doc_id, root in roots.items()
        if component_sizes[root] > 1
    ]
    assert (
        sorted((row.doc_id, row.first.doc_id, row.removed) for row in full_line_matches)
        == expected
    )


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(7)
    passages = [random_text(rng, n_words) for n_words in (50, 50, 51, 80, 300)]
    repeated_line = random_text(rng, 35)
    doc_parts = [
        (random_text(rng, 70), passage, random_text(rng, 70))
        for passage in passages * 3
    ]
    clean_texts = (
        [f"{random_text(rng, 90)}\nAll rights reserved." for _ in range(10)]
        + EDGE_CASE_TEXTS * 2
        + [random_text(rng, 30_000)]
    )
    texts = [
        *map(" ".join, doc_parts),
        *clean_texts,
        f"{repeated_line}\n-\n{repeated_line}",
    ]
    rows = [*enumerate(texts), (len(doc_parts), clean_texts[0]), (None, "no id")]

    result = dedup_paragraphs(documents(spark, rows)).collect()
    result_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) - 1
    for doc_id, (prefix, passage, suffix) in enumerate(doc_parts):
        row, canonical_id = result_by_id[doc_id], doc_id % len(passages)
        assert (
            row.n_repeated and row.text.startswith(prefix) and row.text.endswith(suffix)
        )
        assert row.kept_in == ([] if doc_id == canonical_id else [canonical_id])
        assert (
            row.text == texts[doc_id]
            if doc_id == canonical_id
            else len(row.text.split()) <= 140 + 40
        )
        assert row.n_removed == len(texts[doc_id].encode()) - len(row.text.encode())
    shingle_sets = [shingle_set(text, 5) for text in clean_texts]
    for i, (text, shingles) in enumerate(zip(clean_texts, shingle_sets)):
        row, has_duplicate = (
            result_by_id[len(doc_parts) + i],
            bool(shingles) and shingle_sets.count(shingles) > 1,
        )
        assert (row.text, row.n_repeated) == (
            "" if has_duplicate and shingles in shingle_sets[:i] else text or "",
            int(has_duplicate),
        )
    assert result_by_id[len(texts) - 1].text == f"{repeated_line}\n-\n"


def test_deduplicates_documents_with_only_short_lines(spark):
    rng = random.Random(14)
    line_lengths_by_doc = [[1], [4], [5], [29], [20, 17], [16, 16, 17]]
    texts = [
        "\n".join(random_text(rng, n_words) for n_words in line_lengths)
        for line_lengths in line_lengths_by_doc
    ]
    rows = [
        *enumerate(texts),
        *enumerate(reversed(texts), 10),
        (20, f"{texts[0]} more"),
    ]
    expected = [(doc_id, text, 1, []) for doc_id, text in enumerate(texts)] + [
        (*rows[-1], 0, [])
    ]
    expected += [
        (15 - canonical_id, "", 1, [canonical_id]) for canonical_id in range(len(texts))
    ]
    assert_rows(
        dedup_paragraphs(documents(spark, rows)).select(
            "doc_id", "text", "n_repeated", "kept_in"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_paragraphs(documents(spark, [])).isEmpty()
