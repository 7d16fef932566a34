"""Exact token counts that skip BPE merging for pre-tokens known to encode as a single token.

Vocabulary membership is not enough, since the merges may never build an entry from its own bytes. Every entry is
therefore encoded on its own before the job starts, and only those that produce a single token use the fast path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ordermill.llm.arrays import sum_segments, iter_text_slices
from ordermill.llm.frames import nest_columns, unnest_columns
from ordermill.llm.tokenizer import (
    WORD_CACHE_SIZE,
    WordTokenizer,
    sanitise_text,
    vocabulary_entry_to_bytes,
    load_tokenizer,
    read_vocabulary,
    is_plain_byte_level_bpe,
)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, text: Column | str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text under a byte-level BPE tokenizer defined in JSON.

    No tokens are added, and there is no padding or truncation. A special token's string in a text counts as one token.
    Null and empty texts count as 0. Each row is processed independently without a shuffle, so duplicate rows and empty
    tables need no special handling. An existing `n_tokens` column is replaced.
    """
    definition = read_vocabulary(docs.sparkSession, tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, find_single_token_entries(definition))
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _count_tokens(batches, *tokenizer_broadcast.value)

    return unnest_columns(
        nest_columns(docs, n_tokens=count_tokens_udf(sanitise_text(text))),
        docs,
        "n_tokens",
    )


@lru_cache(maxsize=2)
def find_single_token_entries(definition: str) -> tuple[bytes, ...]:
    """Return the vocabulary entries that encode as exactly one token when they occur as a pre-token."""
    tokenizer = load_tokenizer(definition)
    if not is_plain_byte_level_bpe(tokenizer):
        raise ValueError(
            "Counting by whole tokens needs a plain byte-level BPE tokenizer."
        )
    word_tokenizer = WordTokenizer(tokenizer)
    entries = map(
        vocabulary_entry_to_bytes, tokenizer.get_vocab(with_added_tokens=False)
    )
    return tuple(entry for entry in entries if len(word_tokenizer.ids(entry)) == 1)


def _count_tokens(
    batches: Iterator[pa.Array],
    definition: str,
    single_token_entries: tuple[bytes, ...],
) -> Iterator[pa.Array]:
    word_tokenizer = WordTokenizer(load_tokenizer(definition))
    single_tokens = pa.array(single_token_entries, pa.binary())
    count_word_tokens = lru_cache(WORD_CACHE_SIZE)(
        lambda word: len(word_tokenizer.ids(word))
    )
    for texts in iter_text_slices(batches):
        pretokens, text_offsets = word_tokenizer.split(texts)
        needs_merging = pc.invert(pc.is_in(pretokens, single_tokens))
        to_merge = pretokens.filter(needs_merging).dictionary_encode()
        lengths = np.fromiter(
            map(count_word_tokens, to_merge.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        counts = np.ones(len(pretokens), np.int64)
        counts[needs_merging.to_numpy(zero_copy_only=False)] = lengths[
            to_merge.indices.to_numpy()
        ]
        yield pa.array(sum_segments(counts, text_offsets))
