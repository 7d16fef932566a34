"""Test the built-in queries and corpus pipeline on sample tables against SQL or Python reference implementations."""

from __future__ import annotations

import html
import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermill.llm import queries
from tests.llm.brute_force import (
    brute_force_near_duplicates,
    group_by_text,
    validated_fill_levels,
    reference_fill_levels,
    reference_encoder,
    measures,
    split_document,
)
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    reference_token_ids,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)


def table(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(table(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "url_verdicts"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {view} AS FROM '{sample_dir}/{view}.parquet'")
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result = getattr(queries, name)(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_host_quality_keeps_passing_documents_from_normal_hosts(
    spark, sample_dir, texts
):
    expected = [
        (doc_id, *(metrics := measures(text)), not metrics[-1])
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.host_quality(spark, sample_dir).drop("host_failure_rate"), expected
    )


def test_shuffled_shards(spark, sample_dir, texts):
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.shuffled_shards(spark, sample_dir).drop("shard", "slot"), expected
    )


def test_token_file_index(spark, sample_dir, texts):
    token_arrays = [
        np.array([*reference_token_ids(text), 0], "<u4") for _, text in texts
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, _), start, ids in zip(texts, starts, token_arrays)
    ]
    assert_same_rows(queries.token_file_index(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_near_duplicates(texts, 85),
    )


def test_main_texts_extracts_article_content(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, paragraphs))

    pages = table(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(page), len(text))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)


def test_bpe_round_trip(spark, sample_dir, texts):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    encode = reference_encoder(queries.RANK_FILE)
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(reference_token_ids(text)),
            count > 512,
        )
        for doc_id, text in texts
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def assert_pipeline_result(packed_df, rows):
    distinct = [
        group[0]
        for group in group_by_text(row for row in rows if not measures(row[1])[-1])
    ]
    deduped_rows = [
        row
        for row, (*_, keep) in zip(distinct, brute_force_near_duplicates(distinct, 80))
        if keep
    ]
    pieces = [
        piece
        for doc_id, text, *_ in deduped_rows
        for piece in split_document(doc_id, text, 1024)
    ]
    pieces_df = packed_df.select(
        "doc_id", "piece", "start", "length", "token_ids", "ids_crc32"
    )
    assert_same_rows(pieces_df, [(*piece, crc32(piece[-1])) for piece in pieces])
    fill_levels = validated_fill_levels(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert fill_levels == reference_fill_levels([piece[3] for piece in pieces], 1024)


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, sample_dir, texts):
    assert_pipeline_result(corpus_pipeline.run(spark, sample_dir), texts)


@pytest.mark.parametrize(
    "rows", [[row[:2] for row in edge_case_documents()], []], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_pipeline_result(corpus_pipeline.run(spark, str(tmp_path)), rows)


def test_pipeline_cli_writes_assembled_sequences(spark, tmp_path):
    text = random_text(1, 60)
    documents(spark, [(1, text), (2, f"{text} too"), (3, "short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--out", str(tmp_path / "sequences")]
    )
    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        *reference_token_ids(text),
        2,
    ]
