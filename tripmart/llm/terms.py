"""Tokenization, word hashing and document frequencies for the text classifiers."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import run_start_mask, mix64
from tripmart.llm.rows import limit_arrow_batch_bytes, iter_tuples, valid_text

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# PREFIX_MASKS[n] selects the first n bytes of a word, for n from 0 to 8.
PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def plain_words(text: str) -> list[bytes]:
    """Lowercase a text and split it into words on ASCII whitespace and punctuation."""
    return text.lower().encode().translate(_SEPARATORS_TO_SPACES).split()


class HashedWords(NamedTuple):
    """A text's ``plain_words`` as integer arrays, built without a Python object per word.

    ``heads`` holds each word's first eight bytes. ``keys`` holds a hash of its first eight bytes,
    last eight bytes and length.
    """

    keys: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, text: str) -> HashedWords:
        data = b" " + text.lower().encode().translate(_SEPARATORS_TO_SPACES) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0]
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        windows = np.ndarray(len(data) - 8, "<u8", data, offset=1, strides=(1,))
        capped_lengths = np.minimum(lengths, 8)
        masks = PREFIX_MASKS[capped_lengths]
        prefixes = windows[starts] & masks
        suffixes = windows[ends - capped_lengths] & masks
        return cls(
            mix64(mix64(prefixes) + suffixes) + lengths.view(np.uint64), prefixes
        )

    def counted(self) -> tuple[HashedWords, np.ndarray]:
        """Return the distinct words and their term frequencies."""
        order = self.keys.argsort()
        is_first = run_start_mask(self.keys[order])
        indices = order[is_first]
        return (
            HashedWords(self.keys[indices], self.heads[indices]),
            np.bincount(is_first.cumsum())[1:],
        )


def document_frequencies(
    docs: DataFrame,
    bucket_fn: Callable[[str], np.ndarray],
    num_buckets: int,
    only: np.ndarray | None = None,
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each hash bucket and the total document count.

    Counts are aggregated within each task before the shuffle, and the driver collects at most one
    value per bucket. If ``only`` is given, all other buckets are reported as 0.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets + 1, np.int32)
        for batch in batches:
            counts[num_buckets] += len(batch)
            for (text,) in iter_tuples(batch.columns):
                # NumPy increments a repeated index only once, so each document counts once.
                counts[bucket_fn(text)] += 1
        bucket_ids = (
            np.flatnonzero(counts) if only is None else np.append(only, num_buckets)
        )
        bucket_ids = bucket_ids[counts[bucket_ids] > 0]
        yield pa.record_batch({"bucket": bucket_ids, "texts": counts[bucket_ids]})

    partial_counts = docs.select(valid_text()).mapInArrow(
        count_partition, "bucket long, texts int"
    )
    bucket_ids, doc_counts = (
        partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    )
    totals = np.zeros(num_buckets + 1, np.int64)
    totals[bucket_ids.to_numpy()] = doc_counts.to_numpy()
    return totals[:num_buckets], int(totals[num_buckets])
