"""Utilities for broadcasting Hugging Face tokenizers to executors and batch-encoding text."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from ordermill.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from ordermill.llm.frames import coalesce_empty
from ordermill.llm.pretokens import PreTokenizer
from ordermill.sources.files import Folder

# Element dtype of a binary `token_ids` column. Decode with `numpy.frombuffer(token_ids, ID_TYPE)`.
ID_TYPE = np.dtype("<u4")

# Maximum number of encoded words cached per task, at about 200 bytes each.
WORD_CACHE_SIZE = 1 << 19

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_TO_SYMBOLS = {byte: byte for byte in range(256)} | {
    byte: 0x100 + rank for rank, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_TO_BYTES = {symbol: byte for byte, symbol in _TO_SYMBOLS.items()}

Encoded = tuple[np.ndarray, np.ndarray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return (
        f"{folder}/{name}"
        if folder
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file from a local path or a URI accessible to the Spark session."""
    folder, name = (
        path.rsplit("/", 1)
        if "://" in path
        else os.path.split(f"file://{os.path.abspath(path)}")
    )
    return Folder(spark, folder).read_text(name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a vocabulary file so executors do not need access to the file."""
    return spark.sparkContext.broadcast(read_vocabulary(spark, path))


def sanitise_text(text: Column | str) -> Column:
    """Prepare text for tokenization by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce_empty(text))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer, which encodes each pre-token independently."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer_config.items()
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and len({token.normalized for token in added_tokens}) <= 1
    )


class WordTokenizer:
    """Two-stage wrapper for a plain byte-level BPE tokenizer: `split` pre-tokenizes and `ids` encodes one pre-token."""

    def __init__(self, tokenizer: Tokenizer):
        self._merge = tokenizer.model.tokenize
        self._special = {
            token.content.encode(): [token_id]
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.split = PreTokenizer(
            tokenizer.pre_tokenizer.pre_tokenize_str, self._special
        )

    def ids(self, word: bytes) -> list[int]:
        symbols = word.decode("latin-1").translate(_TO_SYMBOLS)
        return self._special.get(word) or [token.id for token in self._merge(symbols)]


def vocabulary_entry_to_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_TO_BYTES).encode("latin-1", "replace")


def make_document_encoder(
    tokenizer_json: str, end_id: int
) -> Callable[[pa.Array], Encoded]:
    """Build an encoder that returns concatenated token IDs and per-text offsets, appending `end_id` to each text.

    IDs match the library's output with `add_special_tokens=False`. Special tokens in the text are still recognised.
    """
    tokenizer = load_tokenizer(tokenizer_json)
    encode = (
        _make_cached_word_encoder(tokenizer)
        if is_plain_byte_level_bpe(tokenizer)
        else partial(_encode_full_texts, tokenizer)
    )

    def encode_with_end_ids(texts: pa.Array) -> Encoded:
        ids, offsets = encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode_with_end_ids


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )


def _make_cached_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Encoded]:
    """Build an encoder that caches token IDs per word. Most words repeat, and only cache misses are tokenized."""
    word_tokenizer = WordTokenizer(tokenizer)

    @lru_cache(WORD_CACHE_SIZE)
    def encode_word(word: bytes) -> bytes:
        ids = word_tokenizer.ids(word)
        return pack(f"<{len(ids)}I", *ids)

    def encode(texts: pa.Array) -> Encoded:
        pre_tokens, text_offsets = word_tokenizer.split(texts)
        dict_array = pre_tokens.dictionary_encode()
        packed_ids = pa.array(
            list(
                map(encode_word, dict_array.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.binary(),
        )
        data, byte_offsets = get_bytes_and_offsets(packed_ids.take(dict_array.indices))
        return data.view(ID_TYPE), byte_offsets[text_offsets] // ID_TYPE.itemsize

    return encode
