from __future__ import annotations

import base64
import math
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelrank.llm import pieces, queries, token_counts
from reelrank.llm.tables import resolve_tokenizer_path
from reelrank.sources.tables import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import assert_rows

FRAGMENTS = [" ", "   ", "\n", "\r\n", "▁", "<s>", "<0x41>"]
FRAGMENTS += ["the", "ing", "aa", "é", "中", "🙂", "12", "...", "\ufffd"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def model(model_path):
    return pieces.SentencePieceModel(model_path.read_bytes())


@pytest.fixture(scope="module")
def count_tokens():
    lines = map(
        bytes.split, resolve_tokenizer_path(queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=token_counts.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=6
        ),
        max_size=5,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, id_sequences):
    decoded = model.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_sequences]


def test_encode_raises_on_incorrect_merge(model_path, monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda text, costs: list(text))
    with pytest.raises(ValueError, match="another result"):
        pieces.SentencePieceModel(model_path.read_bytes()).encode(
            pa.array(["", "unchecked as a whole"])
        )


def test_edge_case_texts_round_trip(spark, model_path, library):
    rows = [*enumerate([*EDGE_CASE_TEXTS, " " * 5000, "word " * 300_000]), (3, "x")]
    encoded = pieces.encode_pieces(documents(spark, rows), model_path)
    assert_rows(
        encoded, [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    )
    assert_rows(
        pieces.decode_pieces(encoded, model_path),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert pieces.encode_pieces(documents(spark, []), model_path, decode=True).isEmpty()


def test_decode_handles_null_and_out_of_range_ids(spark, model_path, library):
    encoded = create_local_table(
        spark,
        [(1, None), (2, [None, 272]), (3, [-1, 10**6])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows(
        pieces.decode_pieces(encoded, model_path),
        [(1, ""), (2, "the"), (3, library.decode([0, 0]))],
    )


def test_round_trip_report_hashes_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_token_lengths_cover_full_texts_and_long_whitespace_runs(spark, count_tokens):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a" + " \n" * 8000 + " b" + "\n" * 12_000,
                "<|endoftext|>",
            ]
        ),
        (3, "x"),
    ]
    docs = documents(spark, [*rows, (-1, " " * 2_000_000 + "x")])
    expected = [(doc_id, count_tokens(text)) for doc_id, text in rows] + [
        (-1, 2_000_000)
    ]
    assert_rows(
        token_counts.token_lengths(docs, resolve_tokenizer_path(queries.RANK_FILE)),
        expected,
    )


def test_token_budget_matches_per_document_truncation(spark, sample_dir, count_tokens):
    lengths = sorted(
        count_tokens(text)
        for (text,) in read_sample_rows(sample_dir, "documents", "text")
    )
    quantiles = {
        q: lengths[max(math.ceil(round(q * len(lengths), 6)), 1) - 1]
        for q in queries.LENGTH_QUANTILES
    }
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            len(lengths),
            sum(lengths),
            [q for q, length in quantiles.items() if length == limit],
        )
        for limit in {*lengths, *queries.CONTEXT_LIMITS}
    ]
    assert_rows(queries.token_budget(spark, sample_dir), expected)


def test_length_stats_handle_ties_and_empty_input(spark):
    histogram = create_local_table(
        spark, [(0, 1), (7, 5), (7, 3), (90_000, 1)], "n_tokens bigint, n_docs bigint"
    )
    expected = [(0.0, 0), (0.1, 0), (0.11, 7), (0.9, 7), (1.0, 90_000)]
    assert_rows(
        token_counts.length_quantiles(histogram, [q for q, _ in expected]), expected
    )
    assert token_counts.context_limit_stats(histogram.limit(0), limits=[128]).isEmpty()
