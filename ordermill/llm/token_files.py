"""Read and write a tokenised corpus as flat binary files that a training job can memory-map.

A corpus is a directory of parts. Part `NAME` consists of

- `NAME.tokens`: concatenated token ids, little-endian and unsigned, 16-bit if the vocabulary allows and otherwise 32-bit;
- `NAME.offsets`: the start offset of each document and the end offset of the last, as unsigned 64-bit integers;
- `NAME.docs`: the documents' `doc_id`, as an Arrow file.

The Parquet table `manifest` lists the parts in order, with `token_base` and `document_base`, the prefix sums of their
sizes. Each task attempt writes under a unique name, and Spark commits only the successful attempt's manifest row, so a
lost executor can leave orphan files but cannot corrupt the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ordermill.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    iter_document_slices,
    lengths_to_offsets,
    slice_by_budget,
)
from ordermill.llm.frames import checkpoint_to_scratch
from ordermill.llm.tokenizer import (
    ID_TYPE,
    make_document_encoder,
    sanitise_text,
    load_tokenizer,
    broadcast_vocabulary,
)
from ordermill.session import get_shuffle_partitions
from ordermill.sources.files import Folder

OFFSET_TYPE = np.dtype("<u8")

_MANIFEST = "manifest"
_PART_COLUMNS = (
    "part long, name string, id_type string, n_documents long, n_tokens long"
)
_DOCUMENT_COLUMNS = "doc_id long, start long, n_tokens long, token_ids binary"
_DOCS_SCHEMA = pa.schema({"doc_id": pa.int64()})


def write_token_files(
    docs: DataFrame, tokenizer_path: str, location: str, end_id: int
) -> None:
    """Encode each full `text`, append `end_id`, and write the token ids in ascending order of the integer `doc_id`.

    `location` must not already contain a corpus, and must be accessible to every executor: a shared mount, HDFS or an
    object store. A null or empty text is written as just `end_id`. Null document ids sort first; rows with duplicate
    ids are all written, ordered by a hash of their text. Empty input gives a corpus with no parts. Only `doc_id` and
    `text` are read.
    """
    folder = Folder(docs.sparkSession, location)
    if folder.exists(_MANIFEST):
        raise FileExistsError(f"{location} already holds a corpus.")
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    uri = folder.uri()
    max_token_id = max(end_id, *load_tokenizer(definition.value).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text("text").alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    parts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_part(
                batches, uri, definition.value, end_id, id_type
            ),
            _PART_COLUMNS,
        )
    )
    cumulative_window = Window.orderBy("part")
    base_offsets = {
        f"{unit}_base": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("token", "document")
    }
    checkpoint_to_scratch(parts, "token-parts").withColumns(base_offsets).write.parquet(
        folder.path(_MANIFEST)
    )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, location).path(_MANIFEST))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, global token offset `start`, `n_tokens` and 32-bit `token_ids`."""
    uri = Folder(spark, location).uri()

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                uri, part["name"], np.dtype(part["id_type"]), part["token_base"]
            )

    return (
        read_manifest(spark, location)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_parts, _DOCUMENT_COLUMNS)
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for `uri`, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return FileSystem.from_uri(f"s3:{uri[4:]}" if uri.startswith("s3a:") else uri)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    definition: str,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    slices = iter_document_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    encode, (fs, folder) = make_document_encoder(
        definition, end_id
    ), _resolve_file_system(uri)
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    fs.create_dir(folder)
    with (
        fs.open_output_stream(f"{folder}/{name}.tokens") as token_file,
        fs.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        fs.open_output_stream(f"{folder}/{name}.docs") as doc_file,
        pa.ipc.new_file(doc_file, _DOCS_SCHEMA) as doc_writer,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in chain([first_slice], slices):
            ids, offsets = encode(batch["text"])
            token_file.write(ids.astype(id_type))
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
            doc_writer.write(pa.record_batch([batch["doc_id"]], _DOCS_SCHEMA))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
    manifest_row = {
        "part": partition_id,
        "name": name,
        "id_type": id_type,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_part(
    uri: str, name: str, id_type: np.dtype, token_base: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(uri)
    # Remote files cannot be memory-mapped, so use range reads instead.
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with (
        open_file(f"{folder}/{name}.tokens") as token_file,
        open_file(f"{folder}/{name}.offsets") as offset_file,
        open_file(f"{folder}/{name}.docs") as doc_file,
    ):
        doc_ids = pa.ipc.open_file(doc_file).read_all()["doc_id"].combine_chunks()
        offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).astype(np.int64)
        if (
            len(offsets) != len(doc_ids) + 1
            or token_file.size() != offsets[-1] * id_type.itemsize
        ):
            raise ValueError(f"The files of part {name} do not agree in length.")
        starts, sizes = offsets[:-1], np.diff(offsets)
        for span in slice_by_budget(sizes, SLICE_BYTES // ID_TYPE.itemsize):
            ids = np.frombuffer(
                token_file.read_buffer(sizes[span].sum() * id_type.itemsize), id_type
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[span],
                    "start": token_base + starts[span],
                    "n_tokens": sizes[span],
                    "token_ids": to_binary_array(
                        ids.astype(ID_TYPE), lengths_to_offsets(sizes[span])
                    ),
                }
            )
