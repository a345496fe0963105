"""Suffix-array deduplication: remove all but the first occurrence of each long byte string.

A suffix array of the whole corpus does not fit in one task, so passages are first sharded to
co-locate identical strings. Each shard gets its own suffix array and Burrows-Wheeler transform.
Hashes are only used to route passages; every removal is verified byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import run_start_mask, concat_ranges, hash_byte_windows32
from tripmart.llm.passages import BYTES, find_candidate_passages
from tripmart.llm.rows import (
    ColumnIsolator,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
    text_bytes,
    with_result,
    workspace,
)
from tripmart.llm.suffix_array import window_classes

_BYTES_PER_GROUP = 16 << 20
# Sized so that each index fits in the CPU cache.
_BYTES_PER_INDEX = 1 << 17
_RUNS_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Windows are matched against the
    original input, may overlap, and never cross documents. The result has the columns of ``docs``
    plus the following, which replace any existing columns of the same name:

    - ``kept``: the remaining bytes, as binary because a removal may split a multi-byte character.
    - ``removed``: the maximal removed spans, as ``start`` and exclusive ``end``.
    - ``n_removed``: the number of removed bytes.

    Null text is treated as empty, and texts are never truncated. Rows with a null ``doc_id`` are
    dropped. Rows are deduplicated by ``doc_id``, keeping the longest text, so duplicate rows do
    not count as repeated content. Empty input gives an empty result. ``max_anchor_bytes`` limits
    how much data must go into a single index and does not affect the result.
    """
    isolator = ColumnIsolator(docs, "doc_id", "text")
    with workspace(docs.sparkSession) as materialize_result:
        passages, num_passages = find_candidate_passages(
            isolator.rows, BYTES, min_length, max_anchor_bytes
        )
        ranges = _get_window_ranges(passages, min_length).union(
            _find_first_occurrences(passages, num_passages, min_length)
        )
        boundaries_col = F.flatten(F.collect_list(F.array("start", "end"))).alias(
            "windows"
        )
        windows = materialize_result(ranges.groupBy("doc_id").agg(boundaries_col))

    def remove_spans(
        text: bytes, boundaries: np.ndarray | None
    ) -> tuple[bytes, list[tuple[int, int]]]:
        if boundaries is None:
            return text, []
        # First occurrences nest within candidates, so duplicates follow an odd number of boundaries.
        boundaries = np.sort(boundaries).tolist()
        spans = []
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if start < end:
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end + min_length - 1))
        kept_bounds = [0, *(offset for span in spans for offset in span), len(text)]
        return (
            b"".join(text[a:b] for a, b in zip(kept_bounds[::2], kept_bounds[1::2])),
            spans,
        )

    docs_with_windows = deduplicate_by_doc_id(isolator.rows).join(
        windows, "doc_id", "left"
    )
    result_type = "kept binary, removed array<struct<start: long, end: long>>"
    return isolator.restore(
        with_result(
            docs_with_windows, remove_spans, result_type, text_bytes(), "windows"
        ),
        kept=F.col("result.kept"),
        removed=F.col("result.removed"),
        n_removed=(F.length(text_bytes()) - F.length("result.kept")).cast("long"),
    )


def _get_window_ranges(passages: DataFrame, width: int) -> DataFrame:
    """Return the passages' window start positions as disjoint ``(doc_id, start, end)`` ranges."""

    def merge_adjacent_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, starts, ends = (column.to_numpy() for column in batch.columns)
            is_run_start = run_start_mask(doc_ids) | (starts != np.roll(ends, 1))
            runs = [
                doc_ids[is_run_start],
                starts[is_run_start],
                ends[np.roll(is_run_start, -1)],
            ]
            yield pa.record_batch(runs, names=batch.schema.names)

    ranges = passages.selectExpr(
        "doc_id", "start", f"start + length(content) - {width - 1} AS end"
    )
    return ranges.mapInArrow(merge_adjacent_ranges, _RUNS_SCHEMA)


def _find_first_occurrences(
    passages: DataFrame, num_passages: int, width: int
) -> DataFrame:
    """Return ``(doc_id, start, end)`` ranges of the positions where a window first occurs."""
    # Among identical passages, only the earliest can contain a first occurrence.
    # Pack (doc_id, start) into one number to allow hash aggregation; a struct would force a sort.
    start = F.min_by(
        "start", F.col("doc_id").cast("decimal(19)") * (1 << 31) + F.col("start")
    )
    earliest = passages.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("doc_id"), start.alias("start")
    )
    num_buckets = max(
        4 * get_shuffle_partitions(passages),
        num_passages * 2 * width // _BYTES_PER_GROUP,
    )
    bucketed = earliest.selectExpr("*", f"pmod(anchor, {num_buckets}) AS part")

    def find_in_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("anchor", "doc_id", "start")]
        )
        sizes = pc.binary_length(group["content"]).to_numpy().astype(np.int64)
        anchors = group["anchor"].to_numpy()
        contents = group["content"]

        def concat_passages(rows: np.ndarray) -> bytes:
            return b"".join(contents.take(rows).to_numpy())

        # Windows within a passage are distinct, so only passages that share a window need an index.
        is_anchor_start = run_start_mask(anchors)
        is_unique = is_anchor_start & np.append(is_anchor_start[1:], True)
        for rows in _split_into_shards(np.flatnonzero(~is_unique), sizes, anchors):
            is_unique[rows] = ~_has_duplicate_window_hash(
                concat_passages(rows), sizes[rows], width
            )
        ranges = [
            (
                np.flatnonzero(is_unique),
                np.zeros_like(sizes[is_unique]),
                sizes[is_unique] - width + 1,
            )
        ]
        for rows in _split_into_shards(np.flatnonzero(~is_unique), sizes, anchors):
            passage_idx, starts, ends = _find_first_occurrences_in_shard(
                concat_passages(rows), sizes[rows], width
            )
            ranges.append((rows[passage_idx], starts, ends))
        rows, starts, ends = map(np.concatenate, zip(*ranges))
        offsets = group["start"].to_numpy()[rows]
        starts, ends = (
            (offsets + bounds).astype(np.int32) for bounds in (starts, ends)
        )
        return pa.table(
            {"doc_id": group["doc_id"].take(rows), "start": starts, "end": ends}
        )

    grouped = bucketed.repartition(get_shuffle_partitions(passages), "part").groupBy(
        "part"
    )
    return grouped.applyInArrow(find_in_group, _RUNS_SCHEMA)


def _split_into_shards(
    rows: np.ndarray, sizes: np.ndarray, anchors: np.ndarray
) -> list[np.ndarray]:
    """Split sorted rows at anchor boundaries into shards of about ``_BYTES_PER_INDEX`` bytes."""
    offsets = np.cumsum(sizes[rows]) - sizes[rows]
    shard_ids = (
        np.maximum.accumulate(offsets * run_start_mask(anchors[rows]))
        // _BYTES_PER_INDEX
    )
    return np.split(rows, np.flatnonzero(run_start_mask(shard_ids)))[1:]


def _has_duplicate_window_hash(
    text: bytes, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of passages with a repeated window hash; the rest contain no duplicates."""
    window_counts = sizes - width + 1
    hashes = hash_byte_windows32(np.frombuffer(text, np.uint8), width)
    hashes = hashes[concat_ranges(np.cumsum(sizes) - sizes, window_counts)].astype(
        np.int64
    )
    packed = np.sort(hashes << 32 | np.arange(len(sizes)).repeat(window_counts))
    duplicate_idx = np.flatnonzero(~run_start_mask(packed >> 32))
    mask = np.zeros(len(sizes), bool)
    mask[packed[duplicate_idx] & 0xFFFFFFFF] = mask[
        packed[duplicate_idx - 1] & 0xFFFFFFFF
    ] = True
    return mask


def _find_first_occurrences_in_shard(
    text: bytes, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and end of each run of first occurrences in the shard."""
    offsets = np.cumsum(sizes) - sizes
    window_starts = concat_ranges(offsets, sizes - width + 1)
    earliest_by_class = np.full(len(text) + 2, len(text))
    classes = window_classes(text, width)[window_starts]
    np.minimum.at(earliest_by_class, classes, window_starts)
    first_pos = window_starts[earliest_by_class[classes] == window_starts]
    passage_idx = np.searchsorted(offsets, first_pos, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(first_pos - np.arange(len(first_pos)))
        | run_start_mask(passage_idx)
    )
    starts = first_pos[run_starts] - offsets[passage_idx[run_starts]]
    return (
        passage_idx[run_starts],
        starts,
        starts + np.diff(run_starts, append=len(first_pos)),
    )
