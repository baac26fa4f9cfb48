from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import decontamination
from reelrank.llm.decontamination import LcsMatcher, flag_contamination
from reelrank.llm.latent import Passages, fit_latent_space
from reelrank.llm.queries import benchmark_leaks
from reelrank.llm.texts import tokenize_alphanumeric
from reelrank.sources.tables import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows
from tests.support import assert_rows

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def replace_every_nth_word(rng: random.Random, text: str, n: int) -> str:
    return " ".join(
        word if i % n else random_text(rng, 1) for i, word in enumerate(text.split())
    )


def term_counts(texts: list[str], n_terms: int) -> tuple[Passages, np.ndarray]:
    passages = Passages(tokenize_alphanumeric(pa.array(texts)).hashes, n_terms)
    return passages, np.array(
        [np.bincount(row, minlength=n_terms) for row in passages.terms]
    )


@settings(deadline=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(row[-1], prev_row[j + 1])
            )
    assert LcsMatcher(list(left)).length(list(right)) == row[-1]


def test_sparse_products_match_dense_products():
    rng = random.Random(10)
    np_rng = np.random.default_rng(0)
    passages, counts = term_counts(
        [f"{random_text(rng, size)} {'la ' * size}" for size in (0, 1, 16, 17, 400)], 50
    )
    term_vectors, passage_vectors, totals = (
        np_rng.random((size, 3), np.float32) for size in (50, len(counts), 50)
    )
    expected = totals + counts.T @ passage_vectors
    passages.add_to_terms(passage_vectors, totals)
    assert np.allclose(totals, expected) and np.allclose(
        passages.sums(term_vectors), counts @ term_vectors
    )
    assert np.allclose(
        passages.scales(term_vectors[:, 0]),
        1 / np.linalg.norm(counts * term_vectors[:, 0], axis=1),
    )


def test_latent_space_approximates_exact_svd(spark):
    rng = random.Random(11)
    topics = [random_text(rng, 12).split() for _ in range(5)]
    corpus, targets = (
        [" ".join(rng.choices(topic, k=32)) for topic in topics * size]
        for size in (40, 4)
    )
    space = fit_latent_space(
        documents(spark, enumerate(corpus)),
        documents(spark, enumerate(targets)),
        5,
        512,
    )
    passages, counts = term_counts(corpus + targets * 10, 512)
    singular_values = np.linalg.svd(
        counts * space.idf * passages.scales(space.idf)[:, None], compute_uv=False
    )[:5]
    assert np.sum(space.embed(passages) ** 2) == pytest.approx(
        np.sum(singular_values**2), rel=0.02
    )


@pytest.mark.parametrize("bytes_per_pass", [10**6, 4000])
def test_flags_copies_and_paraphrases_without_false_positives(
    spark, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass)
    rng = random.Random(12)
    items = [
        (item_id, random_text(rng, size), random_text(rng, 2))
        for item_id, size in enumerate([8, 20, 40, 40, 150] * 3)
    ]
    (_, short, _), (_, medium, _), (_, question, answer), _, (_, long, _) = items[:5]
    injected = [
        (short, [0]),
        (medium.upper().replace(" ", ",\n"), [1]),
        (
            f"{replace_every_nth_word(rng, long, 4)} {random_text(rng, 20_000)} {medium}",
            [1, 4],
        ),
        (replace_every_nth_word(rng, question, 3), [2]),
        (f"{replace_every_nth_word(rng, question, 2)} {answer}", [2]),
        (replace_every_nth_word(rng, question, 2), []),
        (" ".join(reversed(question.split())) + f" {answer}", []),
        ("yes or no", []),
    ]
    cases = [
        (f"{random_text(rng, 37)} {text} {random_text(rng, 25)}", item_ids)
        for text, item_ids in injected
    ] + [(short, [0])]
    cases += [
        (text, [])
        for text in EDGE_CASE_TEXTS + [random_text(rng, 200) for _ in range(30)]
    ]
    rows = [*enumerate(cases), (0, cases[0])]
    edge_case_items = [
        items[0],
        (None, long, None),
        (50, None, None),
        (51, "", None),
        (52, "yes or no", "no"),
    ]

    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in rows])
    result = flag_contamination(
        docs, create_local_table(spark, items + edge_case_items, BENCHMARK_SCHEMA)
    )
    assert_rows(
        result.drop("lcs_share"),
        [(doc_id, bool(item_ids), item_ids) for doc_id, (_, item_ids) in rows],
    )


def test_flags_all_copies_of_short_items_in_large_benchmark(spark):
    rng = random.Random(13)
    items = [(i, random_text(rng, 15 + i % 9), None) for i in range(10_000)]
    boilerplates = [f" {random_text(rng, 8)} " * 4 for _ in range(10)] * 40
    texts = [
        random_text(rng, i % 16) + boilerplate + item + boilerplate
        for (i, item, _), boilerplate in zip(items, boilerplates)
    ]
    result = flag_contamination(
        documents(spark, enumerate(texts)),
        create_local_table(spark, items, BENCHMARK_SCHEMA),
    )
    assert_rows(result, [(i, True, [i], 1.0) for i in range(len(texts))])


def test_empty_tables_and_items_without_tokens_flag_nothing(spark):
    docs = documents(spark, [(1, "")])
    for items in ([], [(1, "?", None)]):
        assert_rows(
            flag_contamination(
                docs, create_local_table(spark, items, BENCHMARK_SCHEMA)
            ),
            [(1, False, [], 0.0)],
        )
    assert flag_contamination(
        docs.limit(0),
        create_local_table(spark, [(1, "a b c d e f g h", None)], BENCHMARK_SCHEMA),
    ).isEmpty()


def test_flags_all_verbatim_copies_in_sample_data(spark, sample_dir):
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    flagged = {
        (row.doc_id, item_id)
        for row in benchmark_leaks(spark, sample_dir).collect()
        for item_id in row.item_ids
    }
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.1 * len(exact_matches)
    )
