"""Brute-force Python reference implementations of the operators, not intended to scale."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

from ordermill.llm.byte_bpe import parse_ranks
from ordermill.llm.pretokens import PATTERN
from ordermill.llm.tokenizer import ID_TYPE, vocabulary_path
from tests.llm.corpus import reference_token_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
    )


def group_by_text(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return list(groups.values())


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = [shingles(text) for _, text, *_ in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, *_), doc_shingles, cluster in zip(rows, shingle_sets, clusters):
        min_doc_id = min(
            (rows[member][0] for member in cluster if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def split_document(doc_id, text, capacity):
    ids = [*reference_token_ids(text), 2]
    chunk_ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for chunk_index, end in enumerate(chunk_ends):
        start = max(end - capacity, 0)
        yield doc_id, chunk_index, start, end - start, np.array(
            ids[start:end], ID_TYPE
        ).tobytes()


def reference_fill_levels(lengths, capacity):
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        if candidates := [level for level in fill_levels if level + length <= capacity]:
            fill_levels[fill_levels.index(max(candidates))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def validated_fill_levels(placements):
    """Assert that the (sequence, offset, length) placements have no gaps or overlaps and return sorted fill levels."""
    fill_levels = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fill_levels[sequence]
        fill_levels[sequence] += length
    return sorted(fill_levels.values())


def load_ranks(name):
    return parse_ranks(Path(vocabulary_path(name)).read_text())


def reference_encoder(name, pattern=PATTERN):
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=load_ranks(name), special_tokens={}
    ).encode_ordinary
