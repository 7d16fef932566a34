"""Byte-level BPE that shuffles distinct words, so each word's merges are computed once for the whole corpus.

1. Texts are split into pre-tokens (words) and dictionary-encoded per block of documents. Each distinct word gets a
   dictionary index, its slot, so a frequent word produces one row per block rather than one per occurrence.
2. The (word, block, slot) rows are exploded, then shuffled and sorted by word. Each distinct word is encoded once, and
   its token ids are attached to every row for that word.
3. The token ids are shuffled back by block, cogrouped with the stored word positions, and arranged in document order.

Decoding explodes the token ids into short chunks (strips), joins each id to the token table, and concatenates each
document's bytes.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    when,
)

from ordermill.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    iter_document_slices,
    lengths_to_offsets,
    sum_segments,
)
from ordermill.llm.frames import literal_table, checkpoint_to_scratch, store_bucketed
from ordermill.llm.pretokens import PATTERN, PreTokenizer
from ordermill.llm.tokenizer import sanitise_text, read_vocabulary, broadcast_vocabulary
from ordermill.sources.scratch import scratch_path

# A block shares one word dictionary and must fit in a task's memory. It is stored as one row per run of documents.
BLOCK_BYTES = 40 << 20
RUN_BYTES = 1 << 20

# Tokens per row when decoding. Passing a row to Python costs several times as much as joining a token.
STRIP_TOKENS = 8

_RUN_COLUMNS = "block long, doc_ids array<long>, first_words array<long>, slots binary, first_slot long, words array<binary>"


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each `text` in full, returning the integer `doc_id` and `token_ids`.

    Each line of the rank file holds a Base64 token and its rank. There are no special tokens, and null or empty text
    produces no token ids. Returns one row per input row, including null or duplicate ids. Other columns are ignored.
    """
    rank_file = broadcast_vocabulary(docs.sparkSession, ranks_path)
    block_bytes = BLOCK_BYTES
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text("text").alias("text")
    )
    runs = texts.mapInArrow(
        lambda batches: _index_blocks(batches, block_bytes), _RUN_COLUMNS
    )
    runs = store_bucketed(
        runs, "block", scratch_path(docs.sparkSession, "word-positions")
    )

    block_words = runs.select(
        "block", "first_slot", posexplode("words").alias("nth", "word")
    )
    encoded_words = (
        block_words.select(
            "word", "block", (col("first_slot") + col("nth")).cast("int").alias("slot")
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            lambda batches: _encode_words(batches, rank_file.value),
            "block long, parcel binary",
        )
    )
    positions = runs.select("block", "doc_ids", "first_words", "slots").groupBy("block")
    return positions.cogroup(encoded_words.groupBy("block")).applyInArrow(
        _assemble_encoded_documents, "doc_id long, token_ids array<int>"
    )


def read_token_table(spark: SparkSession, ranks_path: str) -> DataFrame:
    """Read a rank file into a lookup table of each token's `bytes` and `token_id`."""
    return literal_table(
        spark,
        _parse_rank_lines(read_vocabulary(spark, ranks_path)),
        "bytes binary, token_id int",
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token ids to bytes, returning the integer `doc_id`, `token_ids` and `decoded`.

    A null or empty array decodes to empty bytes; a null or unknown token id makes `decoded` null. Returns one row per
    input row and ignores other columns. The token table is only as large as the vocabulary, so it is broadcast, which
    avoids a shuffle and keeps each document's tokens together in one task.
    """
    tokens = broadcast(
        checkpoint_to_scratch(
            read_token_table(encoded.sparkSession, ranks_path), "token-bytes"
        )
    )
    strips, parts = _chunk_token_ids(encoded), []
    for index in range(STRIP_TOKENS):
        token_id_col = f"token_id_{index}"
        bytes_col = f"bytes_{index}"
        strips = strips.join(
            tokens.toDF(bytes_col, token_id_col),
            get("ids", index) == col(token_id_col),
            "left",
        )
        parts.append(when(F.size("ids") > index, col(bytes_col)).otherwise(lit(b"")))
    joined = strips.select("doc_id", "position", "ids", concat(*parts).alias("bytes"))
    return joined.mapInArrow(
        _concat_decoded_chunks, "doc_id long, token_ids array<int>, decoded binary"
    )


def _chunk_token_ids(encoded: DataFrame) -> DataFrame:
    """Explode token ids into chunks of up to `STRIP_TOKENS` `ids`, each with a zero-based `position`.

    A document with no token ids produces one empty chunk.
    """
    token_ids = coalesce(col("token_ids").cast("array<int>"), array())
    starts = sequence(lit(1), greatest(F.size("token_ids"), lit(1)), lit(STRIP_TOKENS))
    return (
        encoded.select(col("doc_id").cast("long"), token_ids.alias("token_ids"))
        .select("*", posexplode_outer(starts).alias("position", "start"))
        .select(
            "doc_id",
            "position",
            F.slice("token_ids", "start", STRIP_TOKENS).alias("ids"),
        )
    )


def parse_ranks(rank_file: str) -> dict[bytes, int]:
    return {b64decode(token): rank for token, rank in _parse_rank_lines(rank_file)}


def _parse_rank_lines(rank_file: str) -> Iterator[tuple[str, int]]:
    return (
        (token, int(rank))
        for token, rank in map(str.split, filter(None, rank_file.splitlines()))
    )


def merge_bytes(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """Encode one pre-token: use its id if it is in the vocabulary, otherwise merge adjacent pairs, lowest rank first.

    Uses a linked list of parts and a heap of candidate merges to avoid quadratic time on very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (rank := ranks.get(word[start : stops[middle]])) is not None
        ):
            heappush(merge_heap, (rank, start, middle, stops[middle]))

    for start in range(size - 1):
        push_candidate(start, start + 1)
    while merge_heap:
        _, start, middle, stop = heappop(merge_heap)
        if stops[start] == middle and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            push_candidate(prev_starts[start], start)
            push_candidate(start, stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def _serialize_table(table: pa.Table) -> bytes:
    """Serialize an integer table to compressed Parquet bytes, which are much smaller to shuffle than its rows."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=True,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(value.as_buffer()).read(use_threads=False)


def _group_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        if (size := size + batch.nbytes) >= target_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def _index_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(regex.compile(PATTERN).findall)
    blocks = _group_batches(
        iter_document_slices(batches, min(RUN_BYTES, block_bytes)), block_bytes
    )
    for block_id, runs in enumerate(blocks, TaskContext.get().partitionId() << 32):
        pretokens, word_offsets = zip(*(pre_tokenizer(run["text"]) for run in runs))
        dict_encoded = (
            pa.chunked_array(pretokens, pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        codes = dict_encoded.indices.to_numpy()
        # Assign slots by descending frequency, then alphabetically, because this order compresses best.
        word_counts = pa.table(
            {"uses": np.bincount(codes), "word": dict_encoded.dictionary}
        )
        order = pc.sort_indices(
            word_counts, [("uses", "descending"), ("word", "ascending")]
        )
        words = dict_encoded.dictionary.take(order)
        code_to_slot = np.argsort(order).astype(np.int32)

        words_per_run = -(-len(words) // len(runs))
        starts = lengths_to_offsets(list(map(len, pretokens)))
        for i, run in enumerate(runs):
            row = {
                "block": [block_id],
                "doc_ids": _to_single_list_array(run["doc_id"]),
                "first_words": [word_offsets[i]],
                "slots": [
                    _serialize_table(
                        pa.table(
                            {"slot": code_to_slot[codes[starts[i] : starts[i + 1]]]}
                        )
                    )
                ],
                "first_slot": [i * words_per_run],
                "words": _to_single_list_array(
                    words[i * words_per_run : (i + 1) * words_per_run]
                ),
            }
            yield pa.record_batch(row)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_words(
    batches: Iterator[pa.RecordBatch], rank_file: str
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word once. The input is sorted by word, so caching only the last word is enough."""
    encode_word = lru_cache(maxsize=1)(partial(merge_bytes, parse_ranks(rank_file)))
    for group in _group_batches(batches, BLOCK_BYTES // 2):
        ids = [
            pa.array(map(encode_word, batch["word"].to_pylist()), pa.list_(pa.int32()))
            for batch in group
        ]
        encoded = (
            pa.Table.from_batches(group)
            .drop("word")
            .append_column("ids", pa.chunked_array(ids))
        )
        encoded = encoded.sort_by([("block", "ascending"), ("slot", "ascending")])
        block_ids, starts, sizes = np.unique(
            encoded["block"], return_index=True, return_counts=True
        )
        payloads = [
            _serialize_table(encoded.drop("block").slice(start, size))
            for start, size in zip(starts, sizes)
        ]
        yield pa.record_batch({"block": block_ids, "parcel": payloads})


def _assemble_encoded_documents(runs: pa.Table, parcels: pa.Table) -> pa.Table:
    ids_by_slot = pa.array([], pa.list_(pa.int32()))
    if len(parcels):
        ids_by_slot = (
            pa.concat_tables(map(_deserialize_table, parcels["parcel"]))
            .sort_by("slot")["ids"]
            .combine_chunks()
        )
    doc_batches = []
    for doc_ids, word_offsets, slots in zip(
        runs["doc_ids"], runs["first_words"], runs["slots"]
    ):
        ids_per_word = ids_by_slot.take(
            _deserialize_table(slots)["slot"].combine_chunks()
        )
        token_ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets.values), ids_per_word.values
        )
        doc_batches.append(
            pa.record_batch({"doc_id": doc_ids.values, "token_ids": token_ids})
        )
    return pa.Table.from_batches(doc_batches)


def _concat_decoded_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate decoded chunks, which arrive in document order and have null bytes if a token id is unknown.

    The last document in a group of batches may continue in the next group, so it is carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for group in _group_batches(batches, SLICE_BYTES):
        strips = pa.concat_batches(carryover + group)
        last_doc_start = len(strips) - 1 - strips["position"][-1].as_py()
        carryover = [strips[last_doc_start:]]
        yield _assemble_decoded_documents(strips[:last_doc_start])
    yield from map(_assemble_decoded_documents, carryover)


def _assemble_decoded_documents(strips: pa.RecordBatch) -> pa.RecordBatch:
    positions = strips["position"].to_numpy()
    if ((positions != 0) & (np.diff(positions, prepend=-1) != 1)).any():
        raise RuntimeError("The tokens of a text arrived out of order.")
    doc_boundaries = np.append(np.flatnonzero(positions == 0), len(strips))
    data, byte_offsets = get_bytes_and_offsets(strips["bytes"])
    token_offsets = lengths_to_offsets(pc.list_value_length(strips["ids"]))[
        doc_boundaries
    ]
    has_unknown_id = sum_segments(strips["bytes"].is_null(), doc_boundaries) > 0
    return pa.record_batch(
        {
            "doc_id": strips["doc_id"].take(doc_boundaries[:-1]),
            "token_ids": pa.ListArray.from_arrays(
                token_offsets, strips["ids"].flatten()
            ),
            "decoded": pc.if_else(
                has_unknown_id,
                pa.scalar(None, pa.binary()),
                to_binary_array(data, byte_offsets[doc_boundaries]),
            ),
        }
    )
