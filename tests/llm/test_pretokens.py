"""Test the vectorized pre-tokenizer against the regex, and the per-word encoder against the reference tokenizer."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ordermill.llm.pretokens import PATTERN, PreTokenizer
from ordermill.llm.queries import TOKENIZER_FILE
from ordermill.llm.tokenizer import make_document_encoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids

EDGE_CASE_FRAGMENTS = [
    *"'' \n\tstrevmld1!é\u00a0\u2003\x1c",
    "'re",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenizer(request):
    return request.param, make_document_encoder(
        Path(vocabulary_path(request.param)).read_text(), end_id=7
    )


@given(BATCHES)
@example([text or "" for text in EDGE_CASE_TEXTS])
@settings(max_examples=1500, deadline=None, database=None)
def test_pretokenizer_matches_regex(texts):
    findall = regex.compile(PATTERN).findall
    pretokens, offsets = PreTokenizer(findall)(
        pa.array(["left out", *texts], pa.string())[1:]
    )
    actual = [
        pretokens[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == list(map(findall, texts))


@given(texts=BATCHES)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
@settings(max_examples=700, deadline=None, database=None)
def test_batch_encoding_matches_reference_tokenizer(tokenizer, texts):
    tokenizer_file, encode = tokenizer
    token_ids, offsets = encode(pa.array(texts, pa.string()))
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        [*reference_token_ids(text, tokenizer_file), 7] for text in texts
    ]
