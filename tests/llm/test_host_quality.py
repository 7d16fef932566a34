"""Tests for quality metrics against a reference implementation, and for host filtering on hosts of known quality."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ordermill.llm.host_quality import (
    MEASURES,
    estimate_beta_prior,
    compute_host_quality,
    with_quality_flags,
    filter_by_quality,
    with_quality_measures,
)
from tests.llm.brute_force import measures
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df


def distinct_words(count):
    return " ".join(f"w{i}" for i in range(count))


def host(name, num_good, num_bad):
    return [
        (i, random_text(i, 60) if i < num_good else "buy now", name)
        for i in range(num_good + num_bad)
    ]


def test_quality_measures_match_reference(spark):
    boundary_texts = [
        distinct_words(49),
        distinct_words(50),
        *(distinct_words(30) + " x" * n for n in (30, 31)),
    ]
    rows = edge_case_documents() + [
        (0, text, "site0")
        for text in [*boundary_texts, "a a a", "a a a a", "a b", "c a b c"]
    ]
    result = with_quality_flags(with_quality_measures(documents(spark, rows))).select(
        "doc_id", *MEASURES, "base_failed"
    )
    assert_same_rows(result, [(doc_id, *measures(text)) for doc_id, text, _ in rows])


def test_smoothed_failure_rate_rejects_large_bad_host_but_not_small_one(spark):
    baseline_rows = [row for i in range(60) for row in host(f"ordinary{i}", 37, 3)]
    docs = documents(
        spark,
        baseline_rows + host("farm", 30, 60) + host("tiny", 1, 2) + host(None, 1, 50),
    )
    host_stats = {
        row.host: row
        for row in compute_host_quality(with_quality_measures(docs)).collect()
    }
    assert [name for name, row in host_stats.items() if row.host_rejected] == ["farm"]
    assert (
        3 / 40
        < host_stats["tiny"].host_failure_rate
        < 0.5
        < host_stats["farm"].host_failure_rate
        < 2 / 3
    )
    retained_counts = Counter(row.source for row in filter_by_quality(docs).collect())
    assert retained_counts == {f"ordinary{i}": 37 for i in range(60)} | {
        "tiny": 1,
        None: 1,
    }


def test_estimate_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(3, 9, len(sizes)))
    mean, weight = estimate_beta_prior(
        create_df(
            spark,
            zip(sizes.tolist(), failures.tolist()),
            "documents long, failures long",
        )
    )
    assert (mean, weight) == pytest.approx((0.25, 12), rel=0.1)


@pytest.mark.parametrize(("good", "bad"), [(0, 0), (1, 0), (5, 0), (0, 5), (5, 5)])
def test_handles_empty_or_single_host_corpus(spark, good, bad):
    assert filter_by_quality(documents(spark, host("only", good, bad))).count() == good


def test_other_columns_pass_through(spark):
    docs = with_clashing_columns(documents(spark, host("only", 2, 1)))
    assert_clashing_columns_preserved(
        with_quality_flags(with_quality_measures(docs)), "kept"
    )
    assert filter_by_quality(docs).columns == docs.columns
