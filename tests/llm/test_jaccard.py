from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import clusters
from reelrank.llm.jaccard import NgramJoin, SetJoin
from reelrank.llm.texts import shingles, tokenize_whitespace
from reelrank.sources.tables import create_local_table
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


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    template = random_text(rng, 120)
    footer = random_text(rng, 30)
    revisions = [random_text(rng, 150)]
    for _ in range(12):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = (
        [apply_random_edits(rng, template, rng.randint(0, 5)) for _ in range(60)]
        + revisions
        + EDGE_CASE_TEXTS * 2
    )
    texts += [f"{random_text(rng, rng.randint(0, 8))} {footer}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    # Boundary cases: 17 of 20 shared shingles meets the 85% threshold, while 16 of 19 falls just below it.
    for n_words in (23, 22):
        words = random_text(rng, n_words).split()
        texts += [" ".join(words), "\n".join(words[:-3])]
    rng.shuffle(texts)
    doc_rows = [(i * 2**33 - 5, text) for i, text in enumerate(texts)]
    return doc_rows + doc_rows[:3]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé\x00 \t\n\x0b\x1c", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed = (
        shingles(tokenize_whitespace(pa.array(texts, pa.string())).hashes, width)
        .distinct()
        .lists()
    )
    unhashed = [shingle_set(text, width) for text in texts]
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_pairs_and_components_match_brute_force(spark, rows, no_broadcast):
    shingle_sets = {doc_id: shingle_set(text, 4) for doc_id, text in rows}
    edges = similar_pairs(shingle_sets, 85)
    roots = min_node_by_component(shingle_sets, edges)
    join = NgramJoin(documents(spark, [*rows, (None, "no id")]), width=4, percent=85)

    assert_rows(
        join.groups(),
        [(doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id, _ in rows],
    )
    canonical_ids = {
        min(doc_id for doc_id in shingle_sets if shingle_sets[doc_id] == doc_shingles)
        for doc_shingles in shingle_sets.values()
    }
    assert_rows(
        join.pairs().drop("jaccard"),
        [edge for edge in edges if {*edge[:2]} <= canonical_ids],
    )


def test_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = SetJoin._verified
    template = random_text(rng, 200)
    rows = [(0, template)] + [
        (doc_id, apply_random_edits(rng, template, rng.randint(1, 3)))
        for doc_id in range(1, 500)
    ]

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr("reelrank.llm.jaccard.SetJoin._verified", count_and_verify)
    assert_rows(
        NgramJoin(documents(spark, rows)).groups().select("component_id").distinct(),
        [(0,)],
    )
    assert sum(candidate_counts) < 30 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert NgramJoin(documents(spark, [])).groups().isEmpty()


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 20)
    nodes = random.Random(3).sample(range(1000), 60)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *zip(nodes[40:], nodes[41:]),
        (nodes[0], nodes[0]),
    ]
    expected = [
        (node, root)
        for node, root in min_node_by_component(nodes, edges).items()
        if node != root
    ]
    assert_rows(
        clusters.find_components(
            create_local_table(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )
