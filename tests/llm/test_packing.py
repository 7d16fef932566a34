"""Test packing against sequential best-fit decreasing, and document splitting against the reference tokenizer."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_best_fit,
    pack_documents,
)
from ordermill.llm.queries import TOKENIZER_FILE
from ordermill.llm.tokenizer import vocabulary_path
from tests.llm.brute_force import (
    validated_fill_levels,
    reference_fill_levels,
    split_document,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    documents,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import create_df


@given(
    st.integers(1, 40).flatmap(
        lambda limit: st.tuples(
            st.just(limit), st.lists(st.integers(1, limit), max_size=150)
        )
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_packing_plan_matches_sequential_best_fit(case):
    capacity, lengths = case
    placements = [
        (
            run.first_sequence + i // run.each,
            run.filled + i % run.each * run.length,
            run.length,
        )
        for run in best_fit_decreasing(
            [lengths.count(length) for length in range(capacity + 1)], capacity
        )
        for i in range(run.sequences * run.each)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert validated_fill_levels(placements) == reference_fill_levels(lengths, capacity)


def test_packing_plan_stays_small_for_fifty_billion_pieces():
    counts = np.random.default_rng(0).integers(10**8, size=1024).tolist()
    assert len(list(best_fit_decreasing(counts, 1024))) < 10_000


def test_splitting_and_packing_preserve_all_tokens(spark, like_a_cluster):
    rows, capacity = edge_case_documents(), 200
    docs_df = with_clashing_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, vocabulary_path(TOKENIZER_FILE), capacity, end_id=2
    )
    expected = [
        piece
        for doc_id, text, _ in rows
        for piece in split_document(doc_id, text, capacity)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    fill_levels = validated_fill_levels(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert fill_levels == reference_fill_levels(
        [length for _, _, _, length, _ in expected], capacity
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_skewed_piece_lengths(spark, like_a_cluster):
    lengths = [7] * 3000 + list(range(1, 51)) * 10
    packed_df = pack_best_fit(
        create_df(spark, zip(lengths), "length int").repartition(5), 50
    )
    assert validated_fill_levels(
        packed_df.select("sequence_id", "offset", "length").collect()
    ) == reference_fill_levels(lengths, 50)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), vocabulary_path(TOKENIZER_FILE), 8, 2
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_best_fit(create_df(spark, [(length,), (3,)], "length int"), 8)


def test_preserves_other_columns(spark):
    pieces_df = with_clashing_columns(create_df(spark, [(3,), (8,)], "length int"))
    assert_clashing_columns_preserved(pack_best_fit(pieces_df, 8), "offset")
