"""Split texts into pre-tokens, the spans within which a byte-level BPE tokenizer applies merges.

A regular expression allocates a Python object per match. `PATTERN` only depends on the classes of neighbouring
characters, so this module finds its matches for a whole batch of texts with a few vectorised comparisons instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import to_binary_array, get_bytes_and_offsets

# The split pattern of byte-level BPE vocabularies, and the English contraction suffixes that it splits off.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


class PreTokenizer:
    """Finds the same matches of `PATTERN` as the regex engine used by `split`, leaving `special_tokens` intact.

    Engines support different Unicode versions, so each character is classified with `split` when first seen, and cached.
    """

    def __init__(
        self, split: Callable[[str], Sized], special_tokens: Collection[bytes] = ()
    ):
        self._split = split
        self._special = special_tokens and re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn(np.arange(0x80))

    def __call__(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all pre-tokens of `texts` in order as one flat array, and each text's offset into that array."""
        data, offsets = get_bytes_and_offsets(texts)
        special_spans = self._special_spans(data, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[special_spans] = True

        classes = self._class_per_byte(data)
        is_start = hard_boundaries.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        _split_whitespace(is_start, data, classes, hard_boundaries)
        _split_contractions(is_start, data, hard_boundaries)
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False

        pretoken_offsets = np.flatnonzero(is_start)
        return to_binary_array(data, pretoken_offsets), np.searchsorted(
            pretoken_offsets, offsets
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_spans = pairwise(offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for start, stop in text_spans
            for match in self._special.finditer(data.data, start, stop)
        ]
        return np.array(spans, np.int64)

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(self._split(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _WHITE)

    def _class_per_byte(self, data: np.ndarray) -> np.ndarray:
        classes = self._classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        classes[non_ascii] = self._classes[code_points][np.cumsum(encoded >= 0xC0) - 1]
        return classes


def _split_whitespace(
    is_start: np.ndarray,
    data: np.ndarray,
    classes: np.ndarray,
    hard_boundaries: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it to the word if it is a plain space."""
    is_whitespace = classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True


def _split_contractions(
    is_start: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    """Join an apostrophe that starts a pre-token to a following `CONTRACTIONS` suffix, and end the pre-token there."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
