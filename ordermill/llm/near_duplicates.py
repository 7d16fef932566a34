"""Near-duplicate detection: LSH over HyperMinHash sketches finds candidate pairs, and exact Jaccard verifies them.

Only the connected components matter, so most pairs in a bucket are skipped, and candidates are never materialised as rows:

1. Identical texts are deduplicated into one node.
2. Every member of a bucket is compared with its first node. This connects a group of near-duplicates in linear time.
3. In buckets that still span several components, the members outside the largest one are compared with all the others.
   Bucket sizes are not capped.

Comparisons run in blocks of bounded size, each within one task. A block estimates similarities from the sketches,
verifies the likely pairs, and emits only edges that merge two components.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.llm.arrays import iter_document_slices, lengths_to_offsets
from ordermill.llm.frames import (
    POSITION,
    coalesce_empty,
    checkpoint_to_scratch,
    checkpoint_with_cleanup,
)
from ordermill.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    LshBanding,
    estimate_jaccard,
    jaccard_estimate_cutoff,
    build_registers,
    shingle_hashes,
    split_words,
)
from ordermill.llm.landing import StagedDocuments
from ordermill.operators.components import with_components

# A tile (one side of a comparison block) holds about this many documents, or fewer if they reach the shingle budget.
TILE_DOCUMENTS = 128
TILE_SHINGLES = 1 << 18

# Below this many shingles, one or two bucket collisions can skew an estimate, so every candidate is verified.
FEW_SHINGLES = 16

_SKETCH_COLUMNS = "position long, doc_id long, text_key binary, n_shingles long, registers binary, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingles is at least `threshold_pct` per cent.

    There are no false positives. A pair exactly at the threshold is missed with a probability of about `miss_rate` in
    LSH banding and again in estimation. More similar pairs are missed far less often.
    """

    threshold_pct: int = 80
    shingle_words: int = 5
    miss_rate: float = 3e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold_pct <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range.")

    @property
    def threshold(self) -> float:
        return self.threshold_pct / 100


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's integer `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    A text shorter than a shingle has a single shingle of all its words. A null text or one without words has no
    shingles and matches nothing. `kept` is true when `doc_id` equals `component_id`, so duplicate rows get the same
    flag, and a null id is kept only if its component has no other id. Empty input gives empty output. Only `doc_id`
    and `text` are read.
    """
    texts = docs.select("doc_id", "text")
    clustered = checkpoint_with_cleanup(
        docs.sparkSession,
        lambda: _with_representatives(StagedDocuments(texts), config),
        "near-duplicates",
    )
    component_id = col("keeper.doc_id").alias("component_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id,
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per component of `find_near_duplicates`: the first row with the smallest id.

    Other columns may have any names.
    """
    staged = StagedDocuments(docs)

    def find_duplicate_positions() -> DataFrame:
        return (
            _with_representatives(staged, config)
            .filter(col("keeper")[POSITION] != col(POSITION))
            .select(POSITION)
        )

    return staged.without(
        checkpoint_with_cleanup(docs.sparkSession, find_duplicate_positions, "dropped")
    )


def _with_representatives(
    staged: StagedDocuments, config: SimilarityConfig
) -> DataFrame:
    """Return each row's position, `doc_id`, `n_shingles` and `keeper`, the id and position of its representative row."""
    text = coalesce_empty("text").cast("binary")
    texts = staged.rows.select(
        POSITION, "doc_id", unhex(sha2(text, 256)).alias("text_key"), text.alias("text")
    )
    sketches = checkpoint_to_scratch(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, config), _SKETCH_COLUMNS
        ),
        "sketches",
    )

    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", POSITION)
    distinct_texts = checkpoint_to_scratch(
        sketches.groupBy("text_key").agg(F.min(row_key).alias("keeper")),
        "distinct-texts",
    )
    distinct_texts = distinct_texts.withColumn("node", col("keeper")[POSITION])
    node_sketches = sketches.select(
        col(POSITION).alias("node"), "n_shingles", "registers", "bands"
    )

    members = _find_candidate_buckets(
        node_sketches.join(distinct_texts, "node", "left_semi")
    )
    candidates = (
        staged.texts_at(members.select("node"))
        .toDF("node", "text")
        .join(node_sketches.drop("bands"), "node")
    )
    candidates = checkpoint_to_scratch(
        candidates.join(distinct_texts.drop("text_key"), "node"), "suspects"
    )

    components = _find_components(members, candidates, config)
    representatives = checkpoint_to_scratch(
        components.groupBy("label").agg(F.min("keeper").alias("leader")), "leaders"
    )
    clustered_texts = distinct_texts.join(
        components.join(representatives, "label").select("node", "leader"),
        "node",
        "left",
    )
    representative = when(
        col("n_shingles") > 0, coalesce("leader", "keeper")
    ).otherwise(row_key)
    return sketches.join(clustered_texts, "text_key").select(
        POSITION, "doc_id", "n_shingles", representative.alias("keeper")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    banding = LshBanding(config.threshold, config.miss_rate)

    def compute_sketch(text: bytes) -> tuple[int, bytes, np.ndarray]:
        hashes = shingle_hashes(split_words(text), config.shingle_words)
        registers = build_registers(hashes)
        return len(hashes), registers.tobytes(), banding.keys(hashes, registers)

    for batch in iter_document_slices(batches):
        columns = zip(
            ("n_shingles", "registers", "bands"),
            zip(*map(compute_sketch, batch["text"].to_pylist())),
        )
        yield pa.record_batch(
            {name: batch[name] for name in (POSITION, "doc_id", "text_key")}
            | dict(columns)
        )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, first, node, n_shingles) for the members of every LSH bucket with more than one node."""
    members = sketches.select(explode("bands").alias("bucket"), "node", "n_shingles")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("nodes")
    )
    shared_buckets = checkpoint_to_scratch(
        buckets.filter(col("nodes") > 1).drop("nodes"), "shared-buckets"
    )
    return checkpoint_to_scratch(
        members.join(shared_buckets, "bucket"), "bucket-members"
    )


def _find_components(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, keeper, label) per candidate. Nodes share a label if and only if verified edges connect them."""
    nodes = candidates.select("node", "keeper", col("node").alias("label"))
    for build_groups in (_group_by_first_node, _group_unresolved_buckets):
        assignments = _assign_comparison_blocks(
            checkpoint_to_scratch(build_groups(members, nodes), "contestants")
        )
        labels = with_components(
            nodes,
            "label",
            _find_verified_edges(assignments, candidates, config),
            "merged",
        )
        nodes = checkpoint_to_scratch(
            labels.select("node", "keeper", col("merged_id").alias("label")), "labels"
        )
    return nodes


def _group_by_first_node(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one comparison group per first node, holding the members of every bucket in which that node is first.

    `contest` is the group key. `challenges` flags the probe nodes, which are compared with the rest of their group;
    here the first node is the only probe.
    """
    group_members = members.select(
        col("first").alias("contest"), "node", "n_shingles"
    ).distinct()
    return group_members.join(nodes.select("node", "label"), "node").withColumn(
        "challenges", col("node") == col("contest")
    )


def _group_unresolved_buckets(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one comparison group per bucket with unresolved pairs, deduplicating buckets with the same members."""
    remaining = members.filter(col("node") != col("first")).join(
        nodes.select("node", "label"), "node"
    )
    bucket_components = remaining.groupBy("bucket", "label").agg(
        F.count("*").alias("nodes"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = bucket_components.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(struct("nodes", "label"))["label"].alias("largest"),
        bit_xor("roster").alias("roster"),
    )
    unresolved = (
        buckets.filter(col("parts") > 1)
        .groupBy("roster", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    is_probe = (col("label") != col("largest")).alias("challenges")
    group_members = remaining.join(
        checkpoint_to_scratch(unresolved, "divided-buckets"), "bucket"
    )
    return group_members.select(
        col("bucket").alias("contest"), "node", "n_shingles", "label", is_probe
    )


def _assign_comparison_blocks(group_members: DataFrame) -> DataFrame:
    """Assign nodes to blocks so that each probe node is compared with every other node in its group.

    Probe and non-probe nodes are hash-partitioned into separate tiles of bounded size, with probe tiles numbered first.
    A block pairs a probe tile with itself or with any later tile. Returns (meeting, node, label, asks, answers), where
    `meeting` is the block key, and `asks` and `answers` flag the probe and target sides of the block.
    """
    tile_fraction = least(
        greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS)), lit(1)
    )
    is_probe = col("challenges")
    tile_counts = group_members.groupBy("contest").agg(
        ceil(sum_or_zero(when(is_probe, tile_fraction))).alias("asking"),
        ceil(sum_or_zero(when(~is_probe, tile_fraction))).alias("passive"),
    )
    n_probe_tiles, n_non_probe_tiles, tile, other_tile = map(
        col, ("asking", "passive", "tile", "other")
    )
    assigned_tile = when(is_probe, pmod(F.hash("node"), n_probe_tiles)).otherwise(
        n_probe_tiles + pmod(F.hash("node"), n_non_probe_tiles)
    )
    max_other_tile = (
        when(is_probe, n_probe_tiles + n_non_probe_tiles).otherwise(n_probe_tiles) - 1
    )
    return (
        group_members.join(
            checkpoint_to_scratch(tile_counts, "contest-sizes"), "contest"
        )
        .withColumn("tile", assigned_tile)
        .withColumn("other", explode(sequence(lit(0), max_other_tile)))
        .select(
            concat_ws(
                "/", "contest", least(tile, other_tile), greatest(tile, other_tile)
            ).alias("meeting"),
            "node",
            "label",
            (tile <= other_tile).alias("asks"),
            (tile >= other_tile).alias("answers"),
        )
    )


def _find_verified_edges(
    assignments: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    min_estimate = jaccard_estimate_cutoff(config.threshold, config.miss_rate)

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in iter_document_slices(batches)
        )
        for _, block_rows in groupby(rows, itemgetter("meeting")):
            if edges := list(
                _verify_block_edges(list(block_rows), config, min_estimate)
            ):
                yield pa.record_batch(list(np.array(edges, np.int64).T), ["a", "b"])

    block_members = assignments.join(
        candidates.select(
            "node", "n_shingles", "registers", col("text").cast("binary")
        ),
        "node",
    )
    return (
        block_members.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(verify_blocks, "a long, b long")
    )


def _verify_block_edges(
    rows: list[dict], config: SimilarityConfig, min_estimate: float
) -> Iterator[tuple[int, int]]:
    """Yield the label pairs joined by verified matches in one block, skipping pairs that are already connected."""
    labels, sizes, is_probe, is_target = (
        np.array([row[name] for row in rows])
        for name in ("label", "n_shingles", "asks", "answers")
    )
    registers = np.frombuffer(
        b"".join(row["registers"] for row in rows), REGISTER
    ).reshape(-1, BUCKETS)
    shingle_to_id: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)

    @cache
    def get_shingle_ids(index: int) -> np.ndarray:
        """Return a text's shingle ids. They are keyed on the words themselves, so hash collisions cannot affect them."""
        words = split_words(rows[index]["text"])
        shingles = set(
            zip(
                *(
                    words[shift:]
                    for shift in range(min(config.shingle_words, len(words)))
                )
            )
        )
        return np.fromiter(
            map(shingle_to_id.__getitem__, shingles), np.int32, len(shingles)
        )

    for probe in np.flatnonzero(is_probe).tolist():
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (labels != labels[probe]))
        estimates = estimate_jaccard(
            registers[probe], sizes[probe], registers[targets], sizes[targets]
        )
        if len(
            candidates := targets[
                (estimates >= min_estimate) | (sizes[probe] < FEW_SHINGLES)
            ]
        ):
            is_match = _meets_jaccard_threshold(
                get_shingle_ids(probe),
                list(map(get_shingle_ids, candidates.tolist())),
                config,
            )
            matched_labels = np.unique(labels[candidates[is_match]])
            yield from ((labels[probe], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[probe]


def _meets_jaccard_threshold(
    probe: np.ndarray, candidates: list[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    sizes = np.fromiter(map(len, candidates), np.int64)
    is_shared = np.isin(np.concatenate(candidates), probe, kind="table")
    intersection_sizes = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return 100 * intersection_sizes >= config.threshold_pct * (
        len(probe) + sizes - intersection_sizes
    )
