"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take about twenty times the text they describe, so tasks look at this much text at a time.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def slice_by_budget(lengths: np.ndarray | pa.Array, budget: int) -> Iterator[slice]:
    """Cut a sequence into runs whose lengths add up to at most `budget` plus their last item. No item is split."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(lengths)])
    )


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Batches of texts without nulls, in slices of about `SLICE_BYTES`."""
    return (
        texts[span]
        for texts in batches
        for span in slice_by_budget(pc.binary_length(texts), SLICE_BYTES)
    )


def iter_document_slices(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches with a `text` column without nulls, in slices of about `budget` bytes of text."""
    return (
        batch[span]
        for batch in batches
        for span in slice_by_budget(pc.binary_length(batch["text"]), budget)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the offsets of its values in them."""
    wide = values.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of `items` cut at item `offsets`, without copying them."""
    in_bytes = pa.array(offsets * items.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, in_bytes.buffers()[1], pa.py_buffer(items)],
    )


def sum_segments(values: np.ndarray | pa.Array, offsets: np.ndarray) -> np.ndarray:
    """The sum of `values` from each of `offsets` to the next."""
    return np.diff(lengths_to_offsets(values)[offsets])
