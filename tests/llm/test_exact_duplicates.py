"""Tests for streaming deduplication, checked against a reference that groups by normalised text."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from ordermill.llm.exact_duplicates import (
    ExactDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from ordermill.streaming import batches
from ordermill.streaming.batches import apply_once
from tests.llm.brute_force import group_by_text
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    documents,
    edge_case_documents,
    with_clashing_columns,
)

VARIANTS = [
    (500, "a b"),
    (501, "a \n\tb"),
    (None, "a\rb"),
    (502, "a b "),
    (503, "A b"),
    (504, "a\u00a0b"),
]


def expected_dedup_results(rows):
    return [
        (row[0], group[0][0], len(group), not rank)
        for group in group_by_text(rows)
        for rank, row in enumerate(group)
    ]


def weak_digest(text):
    return (length(text) % 2).cast("string")


def append_documents(spark, rows, input_dir):
    documents(spark, rows, 2).write.parquet(str(input_dir), mode="append")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_dedup_is_exact_across_restarts_and_hash_collisions(
    spark, warehouse, tmp_path, digest
):
    rows = edge_case_documents() + VARIANTS
    input_dir = tmp_path / "in box"
    seen = []
    for batch in (rows[1::2], rows[::2] + [(-50, "a  b")]):
        append_documents(spark, batch, input_dir)
        seen += batch
        result = ExactDeduplicator(str(input_dir), warehouse, digest).catch_up()
        assert_same_rows(
            result.select("doc_id", "keep_id", "group_size", "kept"),
            expected_dedup_results(seen),
        )


def test_rocksdb_state_stores_first_occurrence_without_text(spark, warehouse, tmp_path):
    deduplicator = ExactDeduplicator(str(tmp_path / "inbox"), warehouse)
    for batch in (
        [(doc_id, "same") for doc_id in range(5, 900)],
        [(1, "same"), (2, "new")],
    ):
        append_documents(spark, batch, deduplicator.inbox)
        query = deduplicator.start()
        query.awaitTermination()
    assert query.lastProgress.numInputRows == 2
    (operator,) = query.lastProgress.stateOperators
    assert operator.numRowsTotal == 2 and "rocksdbSstFileSize" in operator.customMetrics
    state = spark.read.format("statestore").load(
        warehouse.folder.path("_streams/copies")
    )
    first_occurrences = [row.value[0].sighting for row in state.collect()]
    assert sorted(occurrence.doc_id for occurrence in first_occurrences) == [2, 5]
    assert set(first_occurrences[0].asDict()) == {"doc_id", "file", "row_index"}


def test_batch_replay_after_crash_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    def commit_and_crash(*args):
        apply_once(*args)
        raise InterruptedError("This batch fails on purpose.")

    deduplicator = ExactDeduplicator(str(tmp_path / "inbox"), warehouse)
    append_documents(spark, VARIANTS[:2], deduplicator.inbox)
    monkeypatch.setattr(batches, "apply_once", commit_and_crash)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        deduplicator.catch_up()
    monkeypatch.undo()
    append_documents(spark, VARIANTS[2:], deduplicator.inbox)
    assert_same_rows(
        deduplicator.catch_up().select("doc_id", "keep_id", "group_size", "kept"),
        expected_dedup_results(VARIANTS),
    )


def test_hash_match_raises_when_first_occurrence_is_missing(spark, warehouse, tmp_path):
    deduplicator = ExactDeduplicator(str(tmp_path / "inbox"), warehouse)
    append_documents(spark, VARIANTS[:1], deduplicator.inbox)
    deduplicator.catch_up()
    documents(spark, VARIANTS[1:2]).write.parquet(deduplicator.inbox, mode="overwrite")
    with pytest.raises(StreamingQueryException, match="no longer there"):
        deduplicator.catch_up()


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = edge_case_documents() + [(*row, "site") for row in VARIANTS]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"),
        [group[0] for group in group_by_text(rows)],
    )
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark, warehouse, tmp_path):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
    (tmp_path / "inbox").mkdir()
    assert ExactDeduplicator(str(tmp_path / "inbox"), warehouse).catch_up().isEmpty()
