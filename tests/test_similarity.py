from __future__ import annotations

import math
import random
from functools import partial

import pytest

from reelrank.operators import terms
from reelrank.operators.components import connected_components
from reelrank.operators.search import sparse
from reelrank.operators.similarity import ContentIndex, PlotTfidfModel, plot_index
from reelrank.plans import content, content_sql, vectors_sql
from reelrank.sources.indexes import NeighborTable
from reelrank.sources.tables import create_local_table
from tests.brute_force import random_sparse_vectors, top_k_per_query
from tests.support import assert_rows, collect_sorted_rows, run_sql

PLOTS = [(1, "space space war"), (2, "The space opera"), (3, "war drama"), (4, None)]


def _movies(spark, plots):
    return create_local_table(spark, plots, "item_id bigint, overview string")


@pytest.fixture
def stop_words(spark):
    return create_local_table(spark, [("the",)], "word string")


def test_tfidf_matches_hand_computed_values(spark, stop_words):
    vectors = (
        PlotTfidfModel(_movies(spark, PLOTS), stop_words).vectors().filter("id < 3")
    )
    expected = [
        (1, "space", 2, 0.894427),
        (1, "war", 1, 0.447214),
        (2, "space", 1, 0.619130),
        (2, "opera", 1, 0.785288),
    ]
    assert_rows(vectors, expected, tolerance=1e-6)


def test_tokenize_with_spark_default_stop_words(spark):
    movies = _movies(spark, [(1, "The war of their worlds")])
    tokens = terms.tokenize(movies, "overview", terms.default_stop_words(spark))
    assert_rows(tokens, [(1, "war"), (1, "worlds")])


def test_matrix_shape_counts_documents_without_terms(spark, stop_words):
    movies = _movies(spark, PLOTS)
    assert_rows(
        terms.compute_matrix_shape(
            terms.count_terms(movies, "overview", stop_words), movies
        ),
        [(4, 1, 4, 6)],
    )


def test_short_neighbor_lists_are_padded_with_lowest_other_ids(spark, stop_words):
    queries = create_local_table(spark, [(1,), (4,)], "query_id bigint")
    neighbors = plot_index(_movies(spark, PLOTS), stop_words).neighbors(queries, k=3)
    expected = [
        (1, 1, 2, 0.553767),
        (1, 2, 3, 0.276883),
        (1, 3, 4, 0.0),
        (4, 1, 1, 0.0),
        (4, 2, 2, 0.0),
        (4, 3, 3, 0.0),
    ]
    assert_rows(neighbors, expected, tolerance=1e-6)


def test_many_duplicates_break_ties_by_lowest_id_and_form_one_group(spark, stop_words):
    plots = [
        (key, "synopsis pending" if key % 3 == 0 else f"plot{key} story{key}")
        for key in range(9000)
    ]
    index = plot_index(_movies(spark, plots), stop_words)
    actual = index.neighbors(k=2).filter("query_id IN (0, 3, 8997)")
    assert_rows(
        actual,
        [
            (0, 1, 3, 1.0),
            (0, 2, 6, 1.0),
            (3, 1, 0, 1.0),
            (3, 2, 6, 1.0),
            (8997, 1, 0, 1.0),
            (8997, 2, 3, 1.0),
        ],
    )
    assert_rows(
        index.groups(),
        [(key, key, 1) if key % 3 else (key, 0, 3000) for key in range(9000)],
    )


def test_near_duplicates_form_one_group_without_emitting_all_pairs(spark, stop_words):
    shared_text = " ".join(f"word{i}" for i in range(60))
    plots = [
        (key, f"{shared_text} twist{key}" if key % 3 == 0 else f"plot{key}")
        for key in range(3000)
    ]
    index = plot_index(_movies(spark, plots), stop_words)
    assert (
        sparse.links_above(index.vectors, 0.5).count()
        < 1000 * spark.sparkContext.defaultParallelism
    )
    assert_rows(
        index.groups(),
        [(key, key, 1) if key % 3 else (key, 0, 1000) for key in range(3000)],
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [*zip(chain, chain[1:]), (5, 3), (3, 5), (9, 5), (9, 3), (7, 7)]
    expected = [(node, 100) for node in range(101, 200)] + [(5, 3), (9, 3)]
    assert_rows(
        connected_components(create_local_table(spark, edges, "a bigint, b bigint")),
        expected,
    )


def _index(spark, vectors) -> ContentIndex:
    rows = [
        (key, term, weight)
        for key, vector in vectors.items()
        for term, weight in vector.items()
    ]
    return ContentIndex(
        create_local_table(spark, zip(vectors), "id bigint"),
        create_local_table(spark, rows, "id bigint, term int, weight double"),
    )


def test_incremental_refresh_matches_full_rebuild(spark):
    before = {**random_sparse_vectors(3, 80), 5: {}, 6: {99: 1.0}}
    deleted_id = min(before)
    updated_id = list(before)[10]
    emptied_id = list(before)[20]
    after = {
        **before,
        updated_id: {1: 0.6, 2: 0.8},
        emptied_id: {},
        7: {99: 1.0},
        -(2**50): {},
    }
    del after[deleted_id]
    old = _index(spark, before)
    new = _index(spark, after)
    assert_rows(
        new.refresh(old.neighbors(k=3), old, k=3),
        collect_sorted_rows(new.neighbors(k=3)),
    )


def test_neighbor_table_updates_from_latest_version_and_ignores_replays(
    spark, stop_words, tmp_path
):
    table = NeighborTable(spark, str(tmp_path))
    snapshots = {
        "first": PLOTS,
        "export-1": PLOTS[1:],
        "export-2": [*PLOTS[1:], (0, "opera drama")],
    }
    index_builders = {
        name: partial(plot_index, _movies(spark, plots), stop_words)
        for name, plots in snapshots.items()
    }
    for name in [*snapshots, "export-1"]:
        table.update(name, index_builders[name])
    assert_rows(
        table.read(), collect_sorted_rows(index_builders["export-2"]().neighbors())
    )


@pytest.mark.parametrize(
    ("job", "exact_sql", "vectors"),
    [
        (
            content.approx_overview_neighbors,
            content_sql.OVERVIEW_NEIGHBORS_ALL,
            vectors_sql.OVERVIEW_TFIDF,
        ),
        (
            content.approx_metadata_neighbors,
            content_sql.METADATA_NEIGHBORS_ALL,
            vectors_sql.METADATA_TERM_VECTORS,
        ),
    ],
    ids=["overview", "metadata"],
)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approximate_neighbors_have_exact_scores_and_are_near_optimal(
    spark, request, tables, job, exact_sql, vectors
):
    data_dir = request.getfixturevalue(tables)
    weights = {}
    for movie, term, _, weight in collect_sorted_rows(run_sql(vectors, data_dir)):
        weights.setdefault(movie, {})[term] = weight
    actual = (
        job(spark, data_dir)
        .select("query_id", "item_id", "similarity", "rank")
        .toArrow()
    )
    exact = run_sql(exact_sql, data_dir)

    pairs = {(a, b) for a, b, *_ in collect_sorted_rows(actual) if a != b}
    rescored = [
        (
            a,
            b,
            sum(
                weight * weights[b].get(term, 0) for term, weight in weights[a].items()
            ),
        )
        for a, b in pairs
    ]
    assert_rows(actual, top_k_per_query([row for row in rescored if row[2] > 0], 10))
    approx_scores = actual["similarity"].to_pylist()
    exact_scores = exact["similarity"].to_pylist()
    assert math.fsum(approx_scores) >= 0.95 * math.fsum(exact_scores)
    assert sum(score > 0.51 for score in approx_scores) >= 0.95 * sum(
        score > 0.51 for score in exact_scores
    )
