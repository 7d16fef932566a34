"""Stage a corpus so that rows can be selected by position without shuffling any text.

Deduplication works on fingerprints, then needs to fetch some texts or drop some rows. Those position lists grow with
the corpus, so they cannot be broadcast, and a regular join would shuffle the whole corpus each time. Instead, every
partition is stored as a block of a bucketed table, and each list is joined to the blocks as bitmaps, one bit per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from ordermill.llm.frames import (
    ROW_INDEX_BITS,
    POSITION,
    ROW,
    get_nested_field,
    nest_columns,
    store_bucketed,
    unnest_columns,
)
from ordermill.sources.scratch import scratch_path

# Each bitmap word covers 2**6 rows.
_WORD_BITS = 6


class StagedDocuments:
    """Documents staged as Parquet at `path`. `rows` holds each document's integer `doc_id`, `text` and `POSITION`."""

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._text_field = get_nested_field(docs, "text")
        rows = (
            nest_columns(docs, doc_id=col("doc_id").cast("long"), text="text")
            .withColumns(
                {
                    ROW: col(ROW).dropFields(self._text_field),
                    POSITION: monotonically_increasing_id(),
                }
            )
            .withColumn("block", shiftright(POSITION, ROW_INDEX_BITS))
        )
        self.path = scratch_path(docs.sparkSession, "landed")
        self.rows = store_bucketed(rows, "block", self.path)

    def texts_at(self, positions: DataFrame) -> DataFrame:
        """Return `POSITION` and `text` for the rows listed in the single-column DataFrame `positions`."""
        return self._picked(positions, listed=True).select(POSITION, "text")

    def without(self, positions: DataFrame) -> DataFrame:
        """Return all columns of the documents not listed in the single-column DataFrame `positions`."""
        remaining = self._picked(positions, listed=False)
        return unnest_columns(
            remaining.withColumn(
                ROW, col(ROW).withField(self._text_field, col("text"))
            ),
            self._docs,
        )

    def _picked(self, positions: DataFrame, listed: bool) -> DataFrame:
        word_index = shiftright(POSITION, _WORD_BITS)
        bit_index = (col(POSITION) % (1 << _WORD_BITS)).cast("int")
        zero_words = self.rows.filter(bit_index == 0).select(
            word_index.alias("word"), lit(0).alias("bits")
        )
        bit_masks = positions.toDF(POSITION).select(
            word_index, call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
        bitmaps = (
            zero_words.union(bit_masks)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(shiftright("word", ROW_INDEX_BITS - _WORD_BITS).alias("of_block"))
            .agg(
                sort_array(collect_list(struct("word", "bits")))["bits"].alias("bitmap")
            )
        )
        bitmap_word = col("bitmap")[
            (word_index % (1 << ROW_INDEX_BITS - _WORD_BITS)).cast("int")
        ]
        join_condition = (col("block") == col("of_block")) & (
            bit_get(bitmap_word, bit_index) == int(listed)
        )
        return self.rows.join(bitmaps.hint("shuffle_hash"), join_condition, "left_semi")
