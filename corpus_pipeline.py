"""Turn raw documents into training sequences: quality filtering, exact and near deduplication, and packing.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return a
subset of the `documents` rows unchanged, preserving extra columns of any name. Empty input produces empty output.

    spark-submit corpus_pipeline.py --data FOLDER --out FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.exact_duplicates import drop_exact_duplicates
from ordermill.llm.frames import checkpoint_with_cleanup
from ordermill.llm.host_quality import filter_by_quality
from ordermill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from ordermill.llm.packing import assemble_sequences
from ordermill.llm.queries import pack_with_checksums, read_table
from ordermill.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, and all documents from sources that mostly fail the rules.

    Null text counts as too short. Documents with a null source are evaluated individually, and duplicate rows are
    kept or dropped together.
    """
    return filter_by_quality(docs, host="source")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents connected by 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Documents with no words are always kept. Null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(
        docs, SimilarityConfig(threshold_pct=80, shingle_words=5)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token ids to a position in a training sequence.

    Every row is packed, including those with a null or duplicate id. Null text is packed as just the end token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_with_cleanup(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="a new folder for the sequences, as Parquet",
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
