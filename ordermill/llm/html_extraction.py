"""Extract the main text of web pages by diffing each page against its nearest neighbours on the same host.

Pages with similar URL paths usually share a template. Each host's pages are therefore sorted by path, each page's
lines are aligned with its neighbours' by longest common subsequence, and the shared lines are removed.

Diffing alone cannot detect an advert that changes between pages, or distinguish a template from a paragraph that two
articles really share. It therefore runs on the lines left by `extract_text_lines` and never removes protected lines.

Parsing dominates the cost, so each page is parsed once and its lines are checkpointed. Only their hashes are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    first,
    get,
    lit,
    make_valid_utf8,
    sha2,
    size,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import iter_text_slices
from ordermill.llm.frames import (
    ROW,
    get_nested_field,
    nest_columns,
    coalesce_empty,
    checkpoint_to_scratch,
    checkpoint_with_cleanup,
    unnest_columns,
)
from ordermill.llm.hot_keys import salted_join
from ordermill.llm.html_lines import extract_text_lines
from ordermill.llm.urls import extract_host, extract_path
from ordermill.operators.ordering import SLICE, with_range_slices

# A page's neighbours are the nearest pages by path on the same host, excluding empty pages and its own duplicates.
NUM_NEIGHBOURS = 2

_BATCH_ROWS = 256
_SORT_COLUMNS = ["host", "path", "digest"]
_OUTLINE_TYPE = pa.struct(
    {"lines": pa.list_(pa.string()), "unprotected": pa.list_(pa.bool_())}
)

# `is_open` marks pages with unprotected (removable) lines. Other pages only serve as neighbours.
_PAGE_SCHEMA = f"{SLICE} int, host string, path string, digest binary, page_key binary, lines array<long>, is_open boolean"
_FOLLOWING_SCHEMA = "following array<struct<prefix int, nth int, lines array<long>>>"


def extract_main_text(pages: DataFrame, keep_html: bool = True) -> DataFrame:
    """Add a `text` column with the article blocks extracted from each page's full `html`, joined by blank lines.

    A line is removed if the page shares it with all of its `NUM_NEIGHBOURS` nearest neighbours, however distant they
    are. Empty pages and duplicates (same path or same lines) are not used as neighbours, so duplicate rows do not
    remove each other's text. Pages with both the same path and the same lines count as one. A page with no neighbour
    on its host, or whose `url` is null or has no host, is filtered by its markup only.

    Null HTML gives empty text, and empty input gives empty output. Other columns are preserved, except an existing
    `text`. If `keep_html` is false, the HTML is dropped right after parsing and is neither stored nor shuffled.
    """
    html = make_valid_utf8(coalesce_empty("html"))
    outline = arrow_udf(
        _parse_outlines, "lines array<string>, unprotected array<boolean>"
    )(html)
    parsed = (
        nest_columns(
            pages, host=extract_host("url"), path=extract_path("url"), outline=outline
        )
        .withColumn("digest", unhex(sha2(array_join("outline.lines", "\n"), 256)))
        .withColumn(
            "page_key", unhex(sha2(concat(F.hex("digest"), "host", "path"), 256))
        )
    )
    if not keep_html:
        parsed = parsed.withColumn(
            ROW, col(ROW).withField(get_nested_field(pages, "html"), lit(""))
        )
    parsed = checkpoint_to_scratch(parsed, "page-lines")

    template_lines = checkpoint_with_cleanup(
        pages.sparkSession, lambda: _find_template_lines(parsed), "template-lines"
    )
    flagged = salted_join(
        parsed, template_lines, parsed.groupBy("page_key").count(), "left"
    )
    content_lines = F.filter(
        "outline.lines",
        lambda _, index: ~coalesce(
            get("shared", index) & get("outline.unprotected", index), lit(False)
        ),
    )
    extracted = unnest_columns(
        flagged.withColumn("text", array_join(content_lines, "\n\n")), pages, "text"
    )
    return extracted if keep_html else extracted.drop("html")


def _find_template_lines(parsed: DataFrame) -> DataFrame:
    """Return `page_key` and per-line `shared` flags for `is_open` pages that share a line with all their neighbours.

    Pages are range-partitioned into even slices, regardless of host size or runs of duplicates. Each slice receives
    the few boundary pages it may need from other slices, and is then scanned once in each direction, holding only the
    pages from `_select_neighbour_candidates` in memory.
    """
    line_hashes = transform("outline.lines", lambda line: xxhash64(line))
    distinct_pages = (
        parsed.where((col("host") != "") & (size("outline.lines") > 0))
        .select(
            *_SORT_COLUMNS,
            "page_key",
            line_hashes.alias("lines"),
            array_contains("outline.unprotected", True).alias("open"),
        )
        .groupBy(*_SORT_COLUMNS, "page_key")
        .agg(first("lines").alias("lines"), bool_or("open").alias("is_open"))
    )
    sliced = with_range_slices(distinct_pages, _SORT_COLUMNS)
    boundary_candidates = _map_sorted_groups(
        sliced.repartition(SLICE), SLICE, _get_boundary_candidates, _PAGE_SCHEMA
    )
    propagated = _map_sorted_groups(
        boundary_candidates.repartition("host"),
        "host",
        _propagate_boundary_candidates,
        _PAGE_SCHEMA,
    )
    pages = sliced.unionByName(propagated).repartition(SLICE)
    with_following = _map_sorted_groups(
        pages,
        SLICE,
        _with_following_neighbours,
        f"{_PAGE_SCHEMA}, {_FOLLOWING_SCHEMA}",
        ascending=False,
    )
    return _map_sorted_groups(
        with_following,
        SLICE,
        _flag_shared_lines,
        "page_key binary, shared array<boolean>",
    )


def _parse_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def parse_outline(html: str) -> tuple[list[str], list[bool]]:
        lines = extract_text_lines(html)
        return [line.text for line in lines], [not line.protected for line in lines]

    for pages in iter_text_slices(batches):
        yield pa.array(map(parse_outline, pages.to_pylist()), _OUTLINE_TYPE)


def _map_sorted_groups(
    pages: DataFrame,
    key: str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    ascending: bool = True,
) -> DataFrame:
    """Apply `func` to each `key` group, streamed in path order. Each group must already be in a single partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            func(group) for _, group in groupby(rows, itemgetter(key))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return pages.sortWithinPartitions(
        key, *_SORT_COLUMNS, ascending=ascending
    ).mapInArrow(process_partition, schema)


def _select_neighbour_candidates(pages_by_distance: list[dict]) -> list[dict]:
    """Select the pages on one side of a boundary that could be neighbours of a page on the other side.

    The input is ordered nearest first, and at most 4 * `NUM_NEIGHBOURS` pages are returned. A page across the boundary
    can exclude as duplicates only one digest and the nearest path. A candidate is pruned only if `NUM_NEIGHBOURS`
    nearer ones remain after any such exclusion.
    """
    nearest = pages_by_distance[0]
    same_path_pages = []
    other_path_pages = []
    for page in pages_by_distance:
        if page["host"] != nearest["host"]:
            break
        candidates = (
            same_path_pages if page["path"] == nearest["path"] else other_path_pages
        )
        excludable_digests = [
            other["digest"] for other in candidates if other["digest"] != page["digest"]
        ]
        if (
            len(candidates)
            - max(map(excludable_digests.count, excludable_digests), default=0)
            < NUM_NEIGHBOURS
        ):
            candidates.append(page)
    return same_path_pages + other_path_pages


def _get_boundary_candidates(pages: Iterator[dict]) -> list[dict]:
    """Return a slice's neighbour candidates for the preceding and following slices."""
    head, tail = [], []
    for page in pages:
        head, tail = _select_neighbour_candidates(
            [*head, page]
        ), _select_neighbour_candidates([page, *tail])
    return head + [page for page in tail if page not in head]


def _propagate_boundary_candidates(ends: Iterator[dict]) -> Iterator[dict]:
    """Copy the candidates from all preceding and following slices into each slice of a host."""
    slices = [
        (slice_id, list(pages)) for slice_id, pages in groupby(ends, itemgetter(SLICE))
    ]
    for direction in (1, -1):
        candidates = []
        for slice_id, pages in slices[::direction]:
            yield from (
                page | {SLICE: slice_id, "is_open": False} for page in candidates
            )
            candidates = _select_neighbour_candidates(pages[::-direction] + candidates)


def _with_preceding_neighbours(
    pages: Iterator[dict],
) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each page and, if it `is_open`, its `NUM_NEIGHBOURS` nearest preceding non-duplicate pages."""
    candidates = []
    for page in pages:
        yield page, (
            _select_nearest_neighbours(page, candidates) if page["is_open"] else []
        )
        candidates = _select_neighbour_candidates([page, *candidates])


def _select_nearest_neighbours(page: dict, pages_by_distance: list[dict]) -> list[dict]:
    """Return the nearest neighbours of `page`, keeping only the lines it also has, since no others can be aligned."""

    def is_eligible(other: dict) -> bool:
        return (
            other["host"] == page["host"]
            and other["path"] != page["path"]
            and other["digest"] != page["digest"]
        )

    page_lines = set(page["lines"])
    return [
        {
            "prefix": len(commonprefix([page["path"], neighbour["path"]])),
            "nth": rank,
            "lines": [line for line in neighbour["lines"] if line in page_lines],
        }
        for rank, neighbour in enumerate(
            islice(filter(is_eligible, pages_by_distance), NUM_NEIGHBOURS)
        )
    ]


def _with_following_neighbours(last_first: Iterator[dict]) -> Iterator[dict]:
    return (
        page | {"following": following}
        for page, following in _with_preceding_neighbours(last_first)
    )


def _flag_shared_lines(pages: Iterator[dict]) -> Iterator[dict]:
    for page, preceding in _with_preceding_neighbours(pages):
        neighbours = sorted(
            preceding + page["following"],
            key=lambda neighbour: (-neighbour["prefix"], neighbour["nth"]),
        )
        alignments = [
            set(longest_common_subsequence(page["lines"], neighbour["lines"]))
            for neighbour in neighbours[:NUM_NEIGHBOURS]
        ]
        if alignments and (shared := set.intersection(*alignments)):
            yield {
                "page_key": page["page_key"],
                "shared": [index in shared for index in range(len(page["lines"]))],
            }


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, in linear space (Hirschberg, CACM 1975)."""
    left = np.array(left, np.int64)
    right = np.array(right, np.int64)
    indices = np.flatnonzero(np.isin(left, right))
    return indices[
        list(_lcs_indices(left[indices], right[np.isin(right, left)], 0))
    ].tolist()


def _lcs_indices(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    min_len = min(len(left), len(right))
    prefix_len = int(np.argmin(np.append(left[:min_len] == right[:min_len], False)))
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _lcs_indices(left[:mid], right[:split], offset)
        yield from _lcs_indices(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths
