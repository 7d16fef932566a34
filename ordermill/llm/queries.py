"""Predefined queries: each applies one operator to a whole table in a directory of `<table>.parquet` tables.

`documents` has doc_id, text and source; `pages` has page_id, url and html. Where an operator returns full texts or token
ids, the query reports their digests. Vocabularies are read from `tokenizer_dir`, falling back to TOKENIZER_DIR.

A `*_SQL` constant next to a query is its equivalent in plain DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from ordermill.llm.byte_bpe import decode_documents, encode_documents
from ordermill.llm.exact_duplicates import find_exact_duplicates
from ordermill.llm.frames import coalesce_empty, checkpoint_to_scratch
from ordermill.llm.host_quality import (
    MEASURES,
    with_quality_flags,
    with_quality_measures,
)
from ordermill.llm.html_extraction import extract_main_text
from ordermill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from ordermill.llm.packing import pack_documents
from ordermill.llm.sharding import shuffle_into_shards
from ordermill.llm.token_counts import with_token_counts
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizer import vocabulary_path
from ordermill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from ordermill.sources.scratch import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
NEAR_COPIES = SimilarityConfig(threshold_pct=85, shingle_words=5)
SHARDS = 16
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 0
TOKEN_LIMIT = 512

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, and whether both it and its source pass the quality rules."""
    measures = with_quality_measures(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", *MEASURES
    )
    flagged = with_quality_flags(
        checkpoint_to_scratch(measures, "measures"), host="source"
    )
    return flagged.select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards with balanced row counts."""
    utf8 = coalesce_empty("text").cast("binary")
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (length(utf8).cast("long") + 1).alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset that best-fit packing assigns to each piece of each document."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into sequences of `SEQUENCE_TOKENS`, and return each piece with its token ids and their CRC-32."""
    packed = pack_documents(
        docs,
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        SEQUENCE_END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files in scratch space, read them back, and return an index row per document."""
    corpus_path = scratch_path(spark, "token-files")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        corpus_path,
        FILE_END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, corpus_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group under `NEAR_COPIES`, and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), NEAR_COPIES)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), keep_html=False)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and which document is kept."""
    groups = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW same AS (PARTITION BY plain)
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return the digests of the token ids and of the decoded bytes."""
    ranks_path = vocabulary_path(RANK_FILE, tokenizer_dir)
    return decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), ranks_path),
        ranks_path,
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's best-matching rule in `URL_RULES` and its verdict. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return verdicts.drop("url")


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || folder AS rule, coalesce(ruling, 'allow') AS verdict
FROM urls LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(site, folder, ruling)
  ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(site || folder) DESC) = 1
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds `TOKEN_LIMIT`."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(coalesce_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
