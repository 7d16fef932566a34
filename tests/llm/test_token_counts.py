"""Test token counts against the reference tokenizer."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermill.llm.queries import TOKENIZER_FILE
from ordermill.llm.token_counts import find_single_token_entries, with_token_counts
from ordermill.llm.tokenizer import vocabulary_path
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    documents,
    reference_token_ids,
    edge_case_documents,
    with_clashing_columns,
)


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_counts_match_reference_tokenizer(spark, rows):
    counts_df = with_token_counts(
        documents(spark, rows), vocabulary_path(TOKENIZER_FILE)
    )
    assert_same_rows(
        counts_df, [(*row, len(reference_token_ids(row[1]))) for row in rows]
    )


def test_fast_path_excludes_entries_unreachable_by_merges(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert set(find_single_token_entries(tokenizer.to_str())) == {
        b"a",
        b"b",
        b"c",
        b"ab",
        b"bc",
    }
    counts_df = with_token_counts(documents(spark, [(1, "abc"), (2, "bc")]), path)
    assert_same_rows(counts_df.select("text", "n_tokens"), [("abc", 2), ("bc", 1)])


def test_invalid_utf8_counts_as_replacement_character(spark):
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = with_token_counts(malformed_df, vocabulary_path(TOKENIZER_FILE))
    assert counts_df.select("n_tokens").first()[0] == len(
        reference_token_ids("a\ufffdb")
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), vocabulary_path("word_bpe_49k.json"))


def test_preserves_other_columns(spark):
    docs_df = with_clashing_columns(documents(spark, [(1, "a")]))
    assert_clashing_columns_preserved(
        with_token_counts(docs_df, vocabulary_path(TOKENIZER_FILE)), "n_tokens"
    )
