"""Split texts into short passages so that identical windows share a key across the corpus.

A window's anchor is its minimizer, the n-gram with the smallest hash (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Consecutive windows with the same
anchor form a passage. Each window belongs to exactly one passage and identical windows have the
same anchor, so indexing the passages for a set of anchors covers all occurrences of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.arrays import (
    batch_by_bytes,
    run_start_mask,
    distinct,
    hash_ngrams,
    concat_ranges,
    hash_byte_windows32,
    mix64,
    sliding_minimum,
    hash_words,
)
from tripmart.llm.repeats import find_duplicate_keys
from tripmart.llm.rows import (
    parse_arrow_schema,
    limit_arrow_batch_bytes,
    flat_map,
    deduplicate_by_doc_id,
    text_bytes,
)
from tripmart.operators.columns import union_all
from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import materialize

_PASSAGE_SCHEMA = "anchor long, doc_id long, start int, content binary"
_WINDOWS_PER_BATCH = 1 << 18
# Small enough for a batch's hashes to fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 15
_PASSAGES_PER_BATCH = 10_000
_POSITION_MASK = np.uint64((1 << 24) - 1)


class WordChunker(NamedTuple):
    """Splits texts into passages using windows of ``window`` words and ``choices`` n-grams."""

    window: int
    choices: int
    unit_bytes = 6

    def cut(self, words: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each passage."""
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(words) - self.window + 1, _WINDOWS_PER_BATCH):
            batch_words = words[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
            hashes = hash_ngrams(
                hash_words(batch_words), self.window - self.choices + 1
            )
            indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = sliding_minimum(indexed_hashes, self.choices)
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            starts.append(run_starts + offset)
            anchors.append(hashes[minimizers[run_starts] & _POSITION_MASK])
        return np.concatenate(starts), np.concatenate(anchors)

    def anchors(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the passage anchors for each text."""
        return (self.cut(text.split())[1] for text in texts)

    def passages(self, df: DataFrame) -> DataFrame:
        """Split ``content`` into passages, keeping only the indices in ``wanted`` if present."""
        return flat_map(df, self._passages, _PASSAGE_SCHEMA)

    def _passages(
        self, parent_anchor: int, doc_id: int, offset: int, text: bytes, indices=None
    ) -> Iterator[tuple]:
        words = text.split()
        starts, anchors = self.cut(words)
        ends = np.append(starts[1:] + self.window - 1, len(words))
        if indices is not None:
            indices = distinct(indices[indices < len(starts)])
            starts, ends, anchors = starts[indices], ends[indices], anchors[indices]
        contents = (
            b" ".join(words[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        anchors = anchors.view(np.int64) ^ parent_anchor
        return zip(
            anchors.tolist(), repeat(doc_id), (starts + offset).tolist(), contents
        )


class ByteChunker(NamedTuple):
    """Splits texts in batches using windows of ``window`` bytes and ``choices`` n-grams."""

    window: int
    choices: int
    unit_bytes = 1

    def anchors(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the passage anchors for each text."""
        for batch_slice in batch_by_bytes(texts):
            counts, _, _, anchors = self.cut(texts[batch_slice])
            yield from (
                anchors[start:end]
                for start, end in pairwise([0, *np.cumsum(counts).tolist()])
            )

    def passages(self, df: DataFrame) -> DataFrame:
        """Split ``content`` into passages, keeping only the indices in ``wanted`` if present."""
        limit_arrow_batch_bytes(df.sparkSession)
        arrow_schema = parse_arrow_schema(_PASSAGE_SCHEMA)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["content"].to_pylist()
                for batch_slice in batch_by_bytes(texts):
                    for columns in self._passages(
                        batch[batch_slice], texts[batch_slice]
                    ):
                        yield pa.record_batch(columns, schema=arrow_schema)

        return df.mapInArrow(process_batches, _PASSAGE_SCHEMA)

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return the passage count per text, and the start, end and anchor of each passage.

        The texts are concatenated for processing, but each keeps only the windows fully contained
        in it, so its passages do not depend on adjacent texts.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.cumsum(sizes) - sizes
        boundaries, anchors = self._runs(np.frombuffer(b"".join(texts), np.uint8))
        first_runs = boundaries.searchsorted(offsets, "right") - 1
        counts = (
            boundaries.searchsorted(offsets + sizes - self.window, "right") - first_runs
        )
        counts[sizes < self.window] = 0
        runs = concat_ranges(first_runs, counts)
        offsets = offsets.repeat(counts)
        starts = np.maximum(boundaries[runs] - offsets, 0)
        ends = np.minimum(
            boundaries[runs + 1] - offsets + self.window - 1, sizes.repeat(counts)
        )
        return counts, starts, ends, anchors[runs]

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundaries and anchor hashes of runs of windows that share a minimizer."""
        num_windows = len(data) - self.window + 1
        ngram_size = self.window - self.choices + 1
        if num_windows < 1:
            return np.zeros(1, np.int64), np.empty(0, np.uint64)
        indices = np.arange(
            min(num_windows, _BYTES_PER_BATCH) + self.choices - 1, dtype=np.uint64
        )
        starts, positions = [], []
        for offset in range(0, num_windows, _BYTES_PER_BATCH):
            hashes = hash_byte_windows32(
                data[offset : offset + _BYTES_PER_BATCH + self.window - 1], ngram_size
            )
            indexed_hashes = hashes.astype(np.uint64) << 32 | indices[: len(hashes)]
            minimizers = sliding_minimum(indexed_hashes, self.choices)
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            starts.append(run_starts + offset)
            positions.append(
                (minimizers[run_starts] & 0xFFFFFFFF).view(np.int64) + offset
            )
        starts = np.concatenate(starts)
        positions = np.concatenate(positions)
        is_start = run_start_mask(positions)
        return np.append(starts[is_start], num_windows), _hash_at_offsets(
            data, positions[is_start], ngram_size
        )

    def _passages(self, batch: pa.RecordBatch, texts: list[bytes]) -> Iterator[list]:
        counts, starts, ends, anchors = self.cut(texts)
        passage_rows = np.arange(len(texts)).repeat(counts)
        selected = np.arange(len(starts))
        if "wanted" in batch.schema.names:
            wanted = batch["wanted"].flatten().to_numpy()
            wanted_rows = np.arange(len(texts)).repeat(
                batch["wanted"].value_lengths().to_numpy()
            )
            selected = distinct(
                ((np.cumsum(counts) - counts)[wanted_rows] + wanted)[
                    wanted < counts[wanted_rows]
                ]
            )
        for offset in range(0, len(selected), _PASSAGES_PER_BATCH):
            indices = selected[offset : offset + _PASSAGES_PER_BATCH]
            row_indices = passage_rows[indices]
            spans = zip(
                row_indices.tolist(), starts[indices].tolist(), ends[indices].tolist()
            )
            yield [
                anchors[indices].view(np.int64)
                ^ batch["anchor"].to_numpy()[row_indices],
                batch["doc_id"].take(row_indices).cast(pa.int64()),
                (starts[indices] + batch["start"].to_numpy()[row_indices]).astype(
                    np.int32
                ),
                [texts[row_index][start:end] for row_index, start, end in spans],
            ]


def _hash_at_offsets(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each offset."""
    uint64_view = sliding_window_view(np.append(data, np.zeros(7, np.uint8)), 8).view(
        "<u8"
    )[:, 0]
    hashes = np.full(len(offsets), width, np.uint64)
    for delta in range(0, width, 8):
        hashes = mix64(
            hashes ^ uint64_view[offsets + delta] << 8 * max(0, delta + 8 - width)
        )
    return hashes


# The chunker type determines whether windows are measured in bytes or words.
ChunkerType = type[ByteChunker | WordChunker]
BYTES, WORDS = ByteChunker, WordChunker


def find_candidate_passages(
    docs: DataFrame, chunker_cls: ChunkerType, window: int, max_anchor_bytes: int
) -> tuple[DataFrame, int]:
    """Return all passages that may contain a duplicate window, and their approximate count.

    The columns are ``anchor``, ``doc_id``, ``start`` and ``content``. Passages with a unique
    anchor are dropped. If an anchor's distinct passages exceed ``max_anchor_bytes``, for example
    around a short line shared by many documents, they are split again using longer n-grams. In
    the worst case, each window becomes its own anchor.
    """
    if window < 1:
        raise ParameterError(f"a window needs a length of at least 1, not {window}")
    chunker = chunker_cls(window, choices=window - window // 3)
    anchors_per_byte = 2 / (chunker.choices + 1) / chunker.unit_bytes
    duplicates_df = find_duplicate_keys(
        docs, np.asarray, anchors_per_byte, prepare=chunker.anchors
    )
    candidate_docs = deduplicate_by_doc_id(docs).join(
        materialize(duplicates_df).rows, "doc_id"
    )
    full_text_df = candidate_docs.select("doc_id", text_bytes(), "repeated").selectExpr(
        "0 AS anchor", "doc_id", "0 AS start", "text AS content", "repeated AS wanted"
    )
    materialized = materialize(chunker.passages(full_text_df))
    passages, finalized_dfs = materialized.rows, []
    while chunker.choices > 1:
        hot_anchors = materialize(_find_hot_anchors(passages, max_anchor_bytes))
        if not hot_anchors.row_count:
            break
        finalized_dfs.append(
            skew_join(passages, hot_anchors.rows, ["anchor"], "left_anti")
        )
        chunker = chunker._replace(choices=max(1, chunker.choices // 4))
        hot_passages = skew_join(passages, hot_anchors.rows, ["anchor"], "left_semi")
        passages = materialize(chunker.passages(hot_passages)).rows
    return union_all([*finalized_dfs, passages]), materialized.row_count


def _find_hot_anchors(passages: DataFrame, max_bytes: int) -> DataFrame:
    sizes = passages.selectExpr(
        "anchor", "xxhash64(content)", "length(content) AS size"
    ).distinct()
    totals = sizes.groupBy("anchor").agg(F.sum("size").alias("size"))
    return totals.filter(F.col("size") > max_bytes).select("anchor")
