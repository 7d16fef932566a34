"""Best-fit packing of documents into training sequences (Ding et al., ICML 2024).

Only documents longer than a sequence are split. The pieces are then placed longest first, each into the open sequence
with the least remaining capacity that fits it. A segment tree over the capacities finds that one in logarithmic time.

The algorithm needs only piece lengths, so it runs on the length histogram and places equal-length pieces in bulk. The
result is a best-fit decreasing packing of the whole corpus, with no waste at partition boundaries. The size of the plan
is bounded by the sequence length alone, so the pieces stay on the executors and are broadcast-joined with it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    to_binary_array,
    iter_document_slices,
    lengths_to_offsets,
)
from ordermill.llm.frames import (
    POSITION,
    ROW,
    nest_columns,
    literal_table,
    checkpoint_with_positions,
    unnest_columns,
    with_random_ranks,
)
from ordermill.llm.tokenizer import (
    make_document_encoder,
    sanitise_text,
    broadcast_vocabulary,
)

_PIECE_COLUMNS = "piece int, start long, length long, token_ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise and split documents with `split_into_pieces`, then pack the pieces with `pack_best_fit`."""
    return pack_best_fit(
        split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each full `text`, append `end_id`, and split it into pieces of `capacity` tokens; the first may be shorter.

    A piece has `doc_id`, its index `piece`, its `start` offset in the document, its `length`, and `token_ids` as
    little-endian unsigned 32-bit integers. A null or empty text gives one piece containing only `end_id`. Every row is
    a separate document, even if its id is null or duplicated. Only `doc_id` and `text` are read.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}.")
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        col("doc_id").alias("doc_id"), sanitise_text("text").alias("text")
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_COLUMNS)])

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_document_encoder(definition.value, end_id)
        for batch in iter_document_slices(batches):
            ids, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            stop = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(stop, capacity)
            columns = [
                piece_index.astype(np.int32),
                stop - length,
                length,
                to_binary_array(ids, lengths_to_offsets(length)),
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(doc_index), *columns], schema.names
            )

    return texts.mapInArrow(encode_and_split, schema)


def pack_best_fit(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence to rows with a `length` from 1 to `capacity`.

    Any other length, including null, raises ValueError. Pieces of equal length, including duplicate rows, are placed in
    a random order determined by `seed`. Sequence ids are unique but not consecutive. Empty input gives empty output.
    Existing `sequence_id` and `offset` columns are replaced, and all others are preserved.
    """
    indexed = checkpoint_with_positions(
        nest_columns(pieces, length=col("length").cast("long")), "pieces"
    )
    counts = _count_by_length(indexed, capacity)[:capacity]
    plan = literal_table(
        pieces.sparkSession,
        best_fit_decreasing(counts, capacity),
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    relative_rank = col("rank") - col("first_rank")
    short_pieces = (
        with_random_ranks(
            indexed.filter(col("length") < capacity), "length", counts, seed
        )
        .join(broadcast(plan), "length")
        .filter(relative_rank.between(0, col("sequences") * col("each") - 1))
        .select(
            ROW,
            (col("first_sequence") + floor(relative_rank / col("each"))).alias(
                "sequence_id"
            ),
            (col("filled") + relative_rank % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )
    # A full-length piece fills its own sequence and needs no shuffle. Its sequence id is above any the plan can use.
    full_pieces = indexed.filter(col("length") == capacity).select(
        ROW, col(POSITION) + sum(counts), lit(0)
    )
    return unnest_columns(
        short_pieces.union(full_pieces), pieces, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence, with `token_ids`, `doc_ids` and `offsets` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _count_by_length(pieces: DataFrame, capacity: int) -> list[int]:
    counts = dict(
        pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    return [counts.get(length, 0) for length in range(capacity + 1)]


class Placement(NamedTuple):
    """An assignment of pieces of one `length`, starting at `first_rank`, to a range of consecutive sequences.

    Every sequence in the range already holds `filled` tokens and receives `each` pieces.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    filled: int


def best_fit_decreasing(counts: Sequence[int], capacity: int) -> Iterator[Placement]:
    """Yield placements for `counts[length]` pieces of every length, longest first.

    Adding a piece only reduces a sequence's free space, so it stays the best fit for that length while another piece
    fits. Each length adds at most two sequence ranges, and a sequence holds fewer than sqrt(2 * capacity) distinct
    lengths, which bounds the number of placements regardless of the counts.
    """
    tree = _CapacitySegmentTree(capacity)
    tree.put(capacity, range(sum(counts)))
    for length in range(len(counts) - 1, 0, -1):
        placed = 0
        while remaining := counts[length] - placed:
            free_space, sequence_ids = tree.take_tightest(length)
            per_sequence = min(free_space // length, remaining)
            used_ids = sequence_ids[: remaining // per_sequence]
            yield Placement(
                length,
                placed,
                used_ids.start,
                len(used_ids),
                per_sequence,
                capacity - free_space,
            )
            tree.put(free_space, sequence_ids[len(used_ids) :])
            tree.put(free_space - per_sequence * length, used_ids)
            placed += per_sequence * len(used_ids)


class _CapacitySegmentTree:
    """Ranges of sequence ids indexed by free space. Each tree node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range with the least free space that fits `length`, and return (free space, sequence ids)."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
