"""Tests for filtering staged documents by position without shuffling their text."""

from __future__ import annotations

import re

from ordermill.llm.frames import POSITION
from ordermill.llm.landing import StagedDocuments
from tests.llm.corpus import assert_same_rows, documents
from tests.support import ExecutionTracker


def test_filtering_by_position_does_not_shuffle_text(spark):
    rows = [(i, f"text {i}", None) for i in range(1000)]
    staged = StagedDocuments(documents(spark, rows, partitions=5))
    positions = staged.rows.filter("doc_id % 3 > 0").select(POSITION)
    tracker = ExecutionTracker(spark)
    assert_same_rows(staged.without(positions), rows[::3])
    assert_same_rows(staged.without(positions.limit(0)), rows)
    assert_same_rows(
        staged.texts_at(positions.union(positions)).select("text"),
        [row[1:2] for row in rows if row[0] % 3],
    )
    exchange_inputs = re.findall(r"Exchange\nInput .*", tracker.plans())
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
