"""Test token files by reading them back with read_token_files and directly with NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ordermill.llm.queries import TOKENIZER_FILE
from ordermill.llm.token_files import read_manifest, read_token_files, write_token_files
from ordermill.llm.tokenizer import ID_TYPE, vocabulary_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_documents,
    with_clashing_columns,
)


def write(spark, rows, output_dir, end_id=0):
    docs_df = with_clashing_columns(documents(spark, rows))
    write_token_files(docs_df, vocabulary_path(TOKENIZER_FILE), str(output_dir), end_id)
    return str(output_dir)


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_in_id_order(
    spark, like_a_cluster, tmp_path, end_id, id_type
):
    rows = edge_case_documents()
    output_dir = tmp_path / "a corpus"
    corpus_path = write(spark, rows, output_dir, end_id)
    actual = read_token_files(spark, corpus_path).orderBy("start").collect()
    expected = [
        (doc_id, np.array([*reference_token_ids(text), end_id], ID_TYPE).tobytes())
        for doc_id, text, _ in rows
    ]
    assert Counter((row.doc_id, row.token_ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [len(row.token_ids) // 4 for row in actual]
    )[:-1].tolist()

    parts = read_manifest(spark, corpus_path).orderBy("part").collect()
    assert len(parts) > 1
    tokens = np.concatenate(
        [np.memmap(output_dir / f"{part.name}.tokens", id_type, "r") for part in parts]
    )
    assert tokens.astype(ID_TYPE).tobytes() == b"".join(row.token_ids for row in actual)
    starts = [
        part.token_base
        + np.memmap(output_dir / f"{part.name}.offsets", "<u8", "r")[:-1]
        for part in parts
    ]
    assert np.concatenate(starts).tolist() == [row.start for row in actual]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    assert read_token_files(spark, write(spark, [], tmp_path)).isEmpty()


def test_rejects_overwrite_and_ignores_orphaned_task_files(spark, tmp_path):
    corpus_path = write(spark, [(1, "kept", None)], tmp_path)
    (tmp_path / "000000-lost.tokens").write_bytes(b"\x01\x00\x02")
    with pytest.raises(FileExistsError):
        write(spark, [(2, "other", None)], tmp_path)
    assert [row.doc_id for row in read_token_files(spark, corpus_path).collect()] == [1]


def test_detects_truncated_file(spark, tmp_path):
    corpus_path = write(spark, [(1, "some words", None)], tmp_path)
    (token_file,) = tmp_path.glob("*.tokens")
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="do not agree in length"):
        read_token_files(spark, corpus_path).collect()
