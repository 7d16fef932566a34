"""Exact deduplication as a stateful stream over the Parquet files in a landing directory.

The keyed state is stored in RocksDB and never expires. For each digest it holds the `doc_id` and locator (file and row
index) of the first document seen, called the anchor, but not its text. When a later document matches that digest, both
texts are fetched by locator and compared byte for byte, so a hash collision never merges different texts.

The state is a streaming aggregation. Spark partially aggregates within each task first, so even a text with a billion
duplicates sends only one row per task to its key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermill.llm.frames import (
    POSITION,
    coalesce_empty,
    checkpoint_to_scratch,
    checkpoint_with_cleanup,
)
from ordermill.llm.hot_keys import salted_join
from ordermill.llm.landing import StagedDocuments
from ordermill.operators.frames import union_by_name
from ordermill.session import temporary_conf, get_shuffle_partitions
from ordermill.sources.scratch import scratch_path, write_and_reload
from ordermill.sources.warehouse import Transaction, Warehouse
from ordermill.streaming.batches import IncrementalTable, start_stream_job

LOCATOR_COLUMNS = ["file", "row_index"]

_DOCUMENT_COLUMNS = "doc_id long, text string"
_LEDGER = IncrementalTable("sightings")
_LEDGER_COLUMNS = (
    "doc_id long, file string, row_index long, digest string, variant string"
)

# Files are hashed into this many groups for pruning, so a batch opens few files and collects a bounded list.
_FILE_GROUPS = 1 << 16

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
# A single run unloads the executors' state stores; a long-running query keeps them open and uploads only changelogs.
_SINGLE_RUN_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
_LONG_RUNNING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. Single spaces are not rewritten."""
    return regexp_replace(coalesce_empty(text), r"[\t-\r ]{2,}|[\t-\r]", " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates `inbox`, a directory or glob of Parquet files with `doc_id` and `text`, with state in `warehouse`.

    Files must not be modified or moved, since locators point into them. Results do not depend on arrival order, batch
    boundaries, restarts or the collision resistance of `digest`. A batch rereads the earlier files that contain the
    anchors it matches, so it processes all pending files, and a few large batches are cheapest.
    """

    inbox: str
    warehouse: Warehouse
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the stream with a trigger `interval`, such as "1 minute". If None, process available files and stop."""
        spark = self.warehouse.spark
        # By default Spark would silently skip a file that lands with a timestamp over a week old.
        reader = spark.readStream.options(maxFileAge="36500d")
        new_docs = (
            _with_locator(reader.schema(_DOCUMENT_COLUMNS).parquet(self.inbox)).select(
                struct("doc_id", *LOCATOR_COLUMNS).alias("sighting"),
                self.digest(normalise_whitespace("text")).alias("digest"),
            )
            # Both branches below reuse this exchange, so the texts are scanned and hashed only once.
            .repartition(get_shuffle_partitions(spark), "sighting")
        )
        first_seen = F.min(struct("batch_time", "sighting")).alias("anchor")
        anchors = (
            new_docs.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        with temporary_conf(
            spark,
            _ROCKSDB_STATE_CONF
            | (_LONG_RUNNING_CONF if interval else _SINGLE_RUN_CONF),
        ):
            return start_stream_job(
                union_by_name([new_docs, anchors]),
                self.warehouse,
                "copies",
                self._record,
                interval,
                "update",
            )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the deduplication results from `verdicts`."""
        self.start().awaitTermination()
        return self.verdicts()

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `LOCATOR_COLUMNS` for every row seen so far.

        Texts are compared after `normalise_whitespace`, so null equals empty. Exactly one row is kept per duplicate
        group: the one with the smallest id (nulls last), with ties broken by the smallest locator.
        """
        snapshot = self.warehouse.snapshot()
        dedup_keys = ["digest", "variant"]
        if _LEDGER.name in snapshot:
            ledger = _LEDGER.read(snapshot)
        else:
            ledger = self.warehouse.spark.createDataFrame([], _LEDGER_COLUMNS)
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *LOCATOR_COLUMNS)
        groups = ledger.groupBy(*dedup_keys).agg(
            F.min(sort_key).alias("keeper"), count("*").alias("group_size")
        )
        duplicate_groups = checkpoint_to_scratch(
            groups.filter(col("group_size") > 1), "repeated-texts"
        )
        canonical_key = coalesce("keeper", sort_key)
        return salted_join(
            ledger, duplicate_groups, duplicate_groups.drop("keeper"), "left"
        ).select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_key == sort_key).alias("kept"),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def _record(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Append a micro-batch to the ledger. Rows whose text differs from their anchor's store it in `variant`."""
        # Read through the caller's session, since the streaming session disables AQE and therefore skew handling.
        write_and_reload(batch_df, path := scratch_path(txn.spark, "batch"))
        reloaded_df = txn.spark.read.schema(batch_df.schema).parquet(path)
        new_docs = reloaded_df.filter(isnull("anchor")).select("sighting.*", "digest")
        anchors = (
            reloaded_df.filter(isnotnull("anchor"))
            .select("digest", "anchor.sighting.*")
            .drop("doc_id")
        )
        collisions = checkpoint_to_scratch(
            self._collisions(new_docs, anchors), "collisions"
        )
        txn.define(_LEDGER.name, StructType.fromDDL(_LEDGER_COLUMNS))
        _LEDGER.add(
            txn,
            new_docs.join(collisions, LOCATOR_COLUMNS, "left").fillna({"variant": ""}),
        )

    def _collisions(self, new_docs: DataFrame, anchors: DataFrame) -> DataFrame:
        matches = new_docs.select(*anchors.columns).join(
            anchors, LOCATOR_COLUMNS, "left_anti"
        )
        matched_anchors = anchors.join(
            matches.groupBy("digest").agg(count("*").alias("n_hits")), "digest"
        )
        texts = self._with_texts(
            checkpoint_to_scratch(union_by_name([matches, matched_anchors]), "locators")
        )
        match_rows = texts.filter(isnull("n_hits"))
        anchor_rows = texts.filter(isnotnull("n_hits"))
        anchor_texts = anchor_rows.select("digest", col("text").alias("anchor_text"))
        text_pairs = salted_join(
            match_rows, anchor_texts, anchor_rows.select("digest", "n_hits")
        )
        collisions = text_pairs.filter(col("text") != col("anchor_text"))
        return collisions.select(
            *LOCATOR_COLUMNS, concat(lit("="), "text").alias("variant")
        )

    def _with_texts(self, locators: DataFrame) -> DataFrame:
        file_group = pmod(xxhash64("file"), lit(_FILE_GROUPS))
        required_groups = [
            group for (group,) in locators.select(file_group).distinct().collect()
        ]
        source_docs = _with_locator(
            self.warehouse.spark.read.schema(_DOCUMENT_COLUMNS).parquet(self.inbox)
        )
        texts = source_docs.filter(file_group.isin(required_groups)).select(
            *LOCATOR_COLUMNS, "text"
        )
        # Avoid a broadcast join: locators grow with the corpus, but compress so well that Spark underestimates them.
        joined = texts.join(locators.hint("shuffle_hash"), LOCATOR_COLUMNS)
        fetched = checkpoint_to_scratch(
            joined.withColumn("text", normalise_whitespace("text")), "fetched-texts"
        )
        if missing_count := locators.count() - fetched.count():
            raise FileNotFoundError(
                f"{missing_count} documents that were seen in {self.inbox} are no longer there."
            )
        return fetched


def _with_locator(df: DataFrame) -> DataFrame:
    return df.select(
        "*", col("_metadata.file_path").alias("file"), "_metadata.row_index"
    )


def find_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Return `ExactDeduplicator.verdicts` for one Parquet file or directory, storing state in scratch space."""
    # A file stream accepts a directory or glob but not a single file. Appending empty braces makes any path a glob.
    deduplicator = ExactDeduplicator(
        f"{path}{{}}", Warehouse(spark, scratch_path(spark, "copies"))
    )
    return deduplicator.catch_up()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `ExactDeduplicator.verdicts` keeps, unchanged.

    A DataFrame has no locators, so it is first staged as files in scratch space. Extra columns may have any name.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    staged = StagedDocuments(docs)

    def find_duplicate_positions() -> DataFrame:
        duplicates = find_exact_duplicates(spark, staged.path).filter("NOT kept")
        return (
            _with_locator(staged.rows)
            .join(duplicates.hint("shuffle_hash"), LOCATOR_COLUMNS)
            .select(POSITION)
        )

    return staged.without(
        checkpoint_with_cleanup(spark, find_duplicate_positions, "dropped")
    )
