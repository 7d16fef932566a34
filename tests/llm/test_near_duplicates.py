"""Test near-duplicate detection against brute force, and HyperMinHash on sets of known Jaccard similarity."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from ordermill.llm import hyperminhash, near_duplicates
from ordermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.brute_force import brute_force_near_duplicates
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def generate_near_duplicate_groups(seed):
    """Generate groups of texts by editing earlier members, so similarities fall on both sides of the threshold."""
    rng, texts = Random(seed), []
    for group_id, num_words in enumerate([6, 12, 30, 60, 90, 150, 400]):
        members = [random_text(100 + group_id, num_words)]
        for _ in range(45):
            members.append(
                apply_random_edits(
                    rng.choice(members), rng, rng.randint(0, 1 + num_words // 50)
                )
            )
            members[-1] += rng.choice(["", "", " more"])
        texts += members
    texts += [
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        random_text(0, 40_000).upper(),
        random_text(0, 39_000),
    ]
    rng.shuffle(texts)
    return [(1000 + i, text, None) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("threshold_pct", "tile_documents"), [(85, 3), (80, 128)])
def test_components_match_brute_force(
    spark, monkeypatch, threshold_pct, tile_documents
):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", tile_documents)
    rows = edge_case_documents() + generate_near_duplicate_groups(threshold_pct)
    result = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(threshold_pct)
    )
    assert_same_rows(result, brute_force_near_duplicates(rows, threshold_pct))


def test_deduplication_uses_exact_threshold_and_preserves_other_columns(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
        (5, ""),
        (6, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows + rows[:2])), SimilarityConfig(85)
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[:1] + rows[2:])
    assert_clashing_columns_preserved(deduped_df)


def test_verification_normalizes_only_ascii_case_and_whitespace(spark):
    def make_text(prefix, special_word):
        return " ".join(
            special_word if i in (30, 60) else f"{prefix}{i}" for i in range(104)
        )

    rows = list(
        enumerate(
            [
                make_text("a", "É"),
                make_text("a", "é"),
                make_text("b", "x\u00a0"),
                make_text("b", "x"),
                make_text("B", "X"),
            ]
        )
    )
    result = find_near_duplicates(documents(spark, rows), SimilarityConfig(85))
    assert_same_rows(
        result.select("doc_id", "component_id"), enumerate([0, 1, 2, 3, 3])
    )


def test_thousands_of_near_duplicates_form_one_component(spark):
    rng, text = Random(0), random_text(7, 300)
    rows = [(doc_id, apply_random_edits(text, rng, 1)) for doc_id in range(6000)]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).groupBy("component_id").count(),
        [(0, 6000)],
    )


def test_comparison_blocks_are_bounded_and_cover_all_required_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    rows = [(1, node, 10, node, node < 40) for node in range(120)]
    candidates_df = create_df(
        spark,
        rows,
        "contest long, node long, n_shingles long, label long, challenges boolean",
    )
    blocks = (
        near_duplicates._assign_comparison_blocks(candidates_df)
        .toPandas()
        .groupby("meeting")
    )
    compared_pairs = {
        frozenset((a, b))
        for _, block in blocks
        for a in block.node[block.asks]
        for b in block.node[block.answers]
    }
    assert compared_pairs >= {frozenset((a, b)) for a in range(40) for b in range(120)}
    assert blocks.size().max() <= 40


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def sketches(rng, num_shared, num_unique):
    common, a, b = (
        rng.integers(1 << 64, size=size, dtype=np.uint64)
        for size in (num_shared, num_unique, num_unique)
    )
    hashes = [np.sort(np.concatenate([common, unique])) for unique in (a, b)]
    return [(values, hyperminhash.build_registers(values)) for values in hashes]


def mean_jaccard_estimate(num_shared, num_unique, num_trials):
    rng = np.random.default_rng(0)
    size = num_shared + num_unique
    pairs = (sketches(rng, num_shared, num_unique) for _ in range(num_trials))
    return np.mean(
        [
            hyperminhash.estimate_jaccard(a, size, b[None], np.array([size]))
            for (_, a), (_, b) in pairs
        ]
    )


@pytest.mark.parametrize(("shared", "own"), [(16, 2), (400, 50), (4000, 3000)])
def test_jaccard_estimate_is_unbiased(shared, own):
    assert mean_jaccard_estimate(shared, own, 300) == pytest.approx(
        shared / (shared + 2 * own), abs=0.006
    )


@pytest.mark.parametrize("size", [100, 5000])
def test_corrects_for_random_collisions_in_low_precision_registers(monkeypatch, size):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    assert hyperminhash.expected_collisions(size, np.array([size])) > 2
    assert mean_jaccard_estimate(0, size, 400) == pytest.approx(0, abs=0.003)


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (1600, 200)])
def test_band_collision_rate_matches_independent_hashes_even_for_small_sets(
    shared, own
):
    rng = np.random.default_rng(0)
    banding = hyperminhash.LshBanding(0.8, 3e-6)
    pairs = (sketches(rng, shared, own) for _ in range(400))
    collisions = np.array([banding.keys(*a) == banding.keys(*b) for a, b in pairs])
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**banding.rows, rel=0.1)
