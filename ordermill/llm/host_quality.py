"""Host-level quality filtering: if most of a host's documents fail the rules, all of its documents are dropped.

Failures are counted per host, and each host's rate is smoothed towards the corpus by a beta prior fitted to all hosts.
Two bad pages are therefore not enough to reject a small host, while two thousand are enough to reject a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    var_pop,
)

from ordermill.llm.arrays import iter_text_slices
from ordermill.llm.frames import (
    ROW,
    nest_columns,
    coalesce_empty,
    checkpoint_to_scratch,
    unnest_columns,
)
from ordermill.llm.hot_keys import salted_join

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that indicate menus, tables and markup rather than prose.
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Minimum pseudo-count of the prior, equal to that of the uniform prior.
MIN_PRIOR_WEIGHT = 2.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two rules reject a document; all four count towards its host's failure rate."""

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        return (col("n_words") < self.min_words) | _exceeds_word_rate(
            "n_repeat_words", self.max_repeat_word_pct
        )

    def any_failed(self) -> Column:
        too_many_symbols = _exceeds_word_rate(
            "n_symbols", self.max_symbols_per_100_words
        )
        return (
            self.base_failed()
            | too_many_symbols
            | _exceeds_word_rate("n_dup_lines", self.max_dup_lines_per_100_words)
        )


def _exceeds_word_rate(measure: str, max_per_100_words: int) -> Column:
    return 100 * col(measure) > max_per_100_words * col("n_words")


def with_quality_measures(docs: DataFrame) -> DataFrame:
    """Add or replace the `MEASURES` columns, computed over the full `text`. Null text is treated as empty.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` the non-blank lines that
    duplicate an earlier line, and `n_repeat_words` the words inside trigrams that occur more than once.
    """
    # Marked non-deterministic only to stop Spark from evaluating the UDF again for a pushed-down filter.
    measures_udf = arrow_udf(
        _compute_measures, ", ".join(f"{name} long" for name in MEASURES)
    ).asNondeterministic()
    return unnest_columns(
        nest_columns(docs, measures=measures_udf(coalesce_empty("text"))).select(
            ROW, "measures.*"
        ),
        docs,
        *MEASURES,
    )


def with_quality_flags(
    measured_docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add `base_failed`, the smoothed `host_failure_rate`, and `kept` to the output of `with_quality_measures`.

    The input is read twice. A document with a null host has no host rate and is checked against the base rules only.
    Duplicate rows are each counted and returned, and empty input gives empty output. Other columns are preserved
    unless they share a name with an added column.
    """
    nested = nest_columns(measured_docs, host=host, **{name: name for name in MEASURES})
    host_stats = compute_host_quality(measured_docs, host, rules)
    host_passed = ~coalesce("host_rejected", lit(False))
    flagged = salted_join(
        nested, host_stats, host_stats.select("host", "documents"), "left"
    ).withColumns(
        {"base_failed": rules.base_failed(), "kept": ~rules.base_failed() & host_passed}
    )
    return unnest_columns(
        flagged, measured_docs, "base_failed", "host_failure_rate", "kept"
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `with_quality_flags` marks as `kept`, unchanged.

    The measures are computed twice to avoid materializing a copy of the documents.
    """
    measured_docs = with_quality_measures(
        nest_columns(docs, host=host, text="text")
    ).drop("text")
    return unnest_columns(
        with_quality_flags(measured_docs, "host", rules).where("kept"), docs
    )


def compute_host_quality(
    measured_docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `documents`, `failures`, the smoothed `host_failure_rate`, and `host_rejected` for each `host`."""
    counts = (
        measured_docs.select(host, rules.any_failed())
        .toDF("host", "failed")
        .where(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    counts = checkpoint_to_scratch(counts, "host-counts")
    prior_mean, prior_weight = estimate_beta_prior(counts)
    smoothed_rate = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    return counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def estimate_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, and return its mean and weight (alpha + beta).

    Variance in excess of sampling noise gives the within-host correlation, 1 / (weight + 1). If there is no excess,
    the weight equals the corpus size. Hosts are weighted equally so that a very large host does not dominate the
    estimate.
    """
    rate = col("failures") / col("documents")
    num_docs = col("documents")
    mean, variance, sampling_noise, total_docs = counts.agg(
        avg(rate), var_pop(rate), avg(1 / num_docs), F.sum(num_docs)
    ).first()
    if not total_docs:
        return 0.0, MIN_PRIOR_WEIGHT
    correlation = (
        (variance / (mean * (1 - mean)) - sampling_noise) / (1 - sampling_noise)
        if 0 < mean < 1 and sampling_noise < 1
        else 0.0
    )
    return mean, max(1 / max(correlation, 1 / (total_docs + 1)) - 1, MIN_PRIOR_WEIGHT)


def _compute_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_text_slices(batches):
        words, word_doc_indices = _flatten_non_blank(pc.ascii_split_whitespace(texts))
        lines, line_doc_indices = _flatten_non_blank(pc.split_pattern(texts, "\n"))
        is_duplicate_line = (
            pd.DataFrame(
                {"owner": line_doc_indices, "line": _dictionary_indices(lines)}
            )
            .duplicated()
            .to_numpy()
        )
        measures = (
            np.bincount(word_doc_indices, minlength=len(texts)),
            np.bincount(word_doc_indices, pc.utf8_length(words).to_numpy(), len(texts)),
            pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
            np.bincount(line_doc_indices, is_duplicate_line, len(texts)),
            np.bincount(
                word_doc_indices,
                _repeated_ngram_mask(_dictionary_indices(words), word_doc_indices),
                len(texts),
            ),
        )
        yield pa.StructArray.from_arrays(
            [counts.astype(np.int64) for counts in measures], MEASURES
        )


def _flatten_non_blank(parts_per_text: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-blank parts and the index of each part's source text."""
    parts = parts_per_text.flatten()
    is_non_blank = pc.and_not(
        pc.not_equal(pc.binary_length(parts), 0), pc.ascii_is_space(parts)
    )
    return (
        parts.filter(is_non_blank),
        pc.list_parent_indices(parts_per_text).filter(is_non_blank).to_numpy(),
    )


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _repeated_ngram_mask(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        doc_indices[WINDOW_WORDS - 1 :] == doc_indices[: 1 - WINDOW_WORDS]
    )
    ngrams = pd.DataFrame(
        {"owner": doc_indices[starts]}
        | {offset: word_ids[starts + offset] for offset in range(WINDOW_WORDS)}
    )
    repeated_starts = starts[ngrams.duplicated(keep=False).to_numpy()]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
