"""Test that operators that number rows or write their own files remain correct when failed tasks are retried."""

from __future__ import annotations

from ordermill.llm.byte_bpe import decode_documents, encode_documents
from ordermill.llm.queries import RANK_FILE, TOKENIZER_FILE, pack_with_checksums
from ordermill.llm.sharding import shuffle_into_shards
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizer import vocabulary_path
from tests.llm.brute_force import validated_fill_levels, reference_fill_levels
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    reference_token_ids,
    random_text,
)
from tests.support import fail_first_task_attempt

ROWS = [(doc_id, random_text(doc_id, 5 * doc_id)) for doc_id in range(40)]
LENGTHS = [(doc_id, len(reference_token_ids(text)) + 1) for doc_id, text in ROWS]


def test_shard_slots_have_no_gaps_or_duplicates(spark):
    sharded_df = shuffle_into_shards(fail_first_task_attempt(documents(spark, ROWS)), 4)
    assert_same_rows(
        sharded_df.select("shard", "slot"), [divmod(i, 10) for i in range(40)]
    )


def test_sequences_have_no_gaps_or_overlaps(spark):
    placements_df = pack_with_checksums(
        fail_first_task_attempt(documents(spark, ROWS))
    ).select("sequence_id", "offset", "length")
    assert validated_fill_levels(placements_df.collect()) == reference_fill_levels(
        [length for _, length in LENGTHS], 1024
    )


def test_token_files_contain_each_document_exactly_once(spark, tmp_path):
    write_token_files(
        fail_first_task_attempt(documents(spark, ROWS)),
        vocabulary_path(TOKENIZER_FILE),
        str(tmp_path),
        0,
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "n_tokens"), LENGTHS
    )


def test_bpe_round_trip_preserves_text(spark):
    ranks_path = vocabulary_path(RANK_FILE)
    decoded_df = decode_documents(
        encode_documents(fail_first_task_attempt(documents(spark, ROWS)), ranks_path),
        ranks_path,
    )
    assert_same_rows(
        decoded_df.drop("token_ids"), [(doc_id, text.encode()) for doc_id, text in ROWS]
    )
