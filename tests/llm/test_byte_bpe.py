"""Tests for byte-level BPE: encoding parity with tiktoken and round-trip decoding."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import byte_bpe
from ordermill.llm.byte_bpe import decode_documents, encode_documents, merge_bytes
from ordermill.llm.queries import RANK_FILE
from ordermill.llm.tokenizer import vocabulary_path
from tests.llm.brute_force import reference_encoder, load_ranks
from tests.llm.corpus import documents, edge_case_documents, with_clashing_columns
from tests.support import ExecutionTracker, final_plan, create_df


def assert_decoded(result, expected):
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def unsplit():
    return load_ranks(RANK_FILE), reference_encoder(RANK_FILE, r"[\s\S]+")


@given(word=st.text("aaeht n.é0", min_size=1, max_size=60) | st.text(min_size=1))
@settings(max_examples=1000, deadline=None, database=None)
def test_merge_bytes_matches_tiktoken(unsplit, word):
    ranks, encode = unsplit
    assert merge_bytes(ranks, word.encode()) == encode(word)


@pytest.mark.parametrize(
    ("name", "block_bytes"),
    [(RANK_FILE, 300), ("byte_bpe_multi_50k.tiktoken", 1 << 20)],
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, like_a_cluster, monkeypatch, name, block_bytes
):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", block_bytes)
    rows = edge_case_documents()
    encode = reference_encoder(name)
    encoded = encode_documents(
        with_clashing_columns(documents(spark, rows)), vocabulary_path(name)
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text, _ in rows
    ]
    assert_decoded(decode_documents(encoded, vocabulary_path(name)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_texts(spark, rows):
    ranks_path = vocabulary_path(RANK_FILE)
    decoded = decode_documents(
        encode_documents(documents(spark, rows), ranks_path), ranks_path
    )
    assert_decoded(decoded, [(doc_id, [], b"") for doc_id, _ in rows])


def test_shuffles_only_words_and_token_ids(spark):
    ranks_path = vocabulary_path(RANK_FILE)
    plan = final_plan(
        decode_documents(
            encode_documents(documents(spark, [(1, "a b")]), ranks_path), ranks_path
        )
    )
    assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 2
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("ordermill_")
    ]


def test_decode_handles_invalid_ids_and_multi_batch_document(spark):
    cases = [
        ([0, 1], b'!"'),
        (None, b""),
        ([0, 10**6], None),
        ([None], None),
        ([64] * 10**6, b"a" * 10**6),
        ([], b""),
    ]
    encoded = create_df(
        spark, enumerate(ids for ids, _ in cases), "doc_id int, token_ids array<int>"
    )
    decoded = decode_documents(
        with_clashing_columns(encoded.coalesce(1)), vocabulary_path(RANK_FILE)
    )
    assert_decoded(
        decoded, [(doc_id, ids or [], text) for doc_id, (ids, text) in enumerate(cases)]
    )


def test_decode_join_outputs_far_fewer_rows_than_tokens(spark):
    encoded = create_df(spark, [(1, [64] * 8000)], "doc_id int, token_ids array<int>")
    decoded = decode_documents(encoded, vocabulary_path(RANK_FILE))
    tracker = ExecutionTracker(spark)
    assert_decoded(decoded, [(1, [64] * 8000, b"a" * 8000)])
    assert 0 < tracker.most_rows("BroadcastHashJoin") <= 1000


def test_decode_short_sequences_with_invalid_id_at_each_position(spark):
    valid = [
        (list(range(64, 64 + size)), bytes(range(97, 97 + size))) for size in range(19)
    ]
    positions = [(ids, i) for ids, _ in valid for i in range(len(ids))]
    invalid = [
        ([*ids[:i], invalid_id, *ids[i + 1 :]], None)
        for ids, i in positions
        for invalid_id in (None, -1)
    ]
    encoded = create_df(
        spark,
        [(None, ids) for ids, _ in valid + invalid],
        "doc_id int, token_ids array<int>",
    )
    assert_decoded(
        decode_documents(encoded, vocabulary_path(RANK_FILE)),
        [(None, *case) for case in valid + invalid],
    )
