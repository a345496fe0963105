"""Shingle sets, their partitioning into segments, and the per-block index for similarity joins.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Similar sets differ in at most ``h`` shingles. The shingle universe is
hash-partitioned into segments, and each segment is allocated 0, 1 or 2 probes, ``h + 1`` in total.
By the pigeonhole principle, some segment differs in fewer shingles than it has probes, so it is
either identical in both sets or identical after one deletion.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count as count_up
from itertools import pairwise, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.arrays import (
    batch_by_bytes,
    distinct,
    hash_ngrams,
    concat_ranges,
    mix64,
    hash_words,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def tokenize_and_hash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full lowercased word, and each text's offsets into them."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    windows = sliding_window_view(data, 8).view("<u8")[:, 0]
    # Words never contain spaces, so space padding keeps words of different lengths distinct.
    padding = np.uint64(0x2020202020202020)
    hashes = mix64(
        (windows[starts] ^ padding) & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    )
    over_8 = np.flatnonzero(sizes > 8)
    rest = (windows[starts[over_8] + 8] ^ padding) & _LOW_BYTE_MASKS.take(
        sizes[over_8] - 8, mode="clip"
    )
    hashes[over_8] = mix64(hashes[over_8] + rest)
    over_16 = over_8[sizes[over_8] > 16]
    spans = zip(starts[over_16].tolist(), sizes[over_16].tolist())
    hashes[over_16] = hash_words(
        [joined[start : start + size] for start, size in spans]
    )
    return hashes, starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


class PartitionScheme:
    """Defines the shingling, the set-size bands, and each band's partitioning into segments."""

    def __init__(self, shingle_words: int, threshold: Fraction):
        self._shingle_words = shingle_words
        self._part, self._whole = threshold.as_integer_ratio()
        self._empty_signatures: dict[int, np.ndarray] = {}
        self._band_ends = [1]
        while (start := self._band_ends[-1] + 1) < 1 << 31:
            self._band_ends.append(
                max(start * self._whole // self._part, start + start // 16)
            )

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        """Return a text's shingles as tuples of words, including duplicates."""
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self._shingle_words, len(words))))
        )

    def token_sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        width = self._shingle_words
        for batch in batch_by_bytes(texts):
            word_hashes, offsets = tokenize_and_hash(texts[batch])
            ngram_hashes = hash_ngrams(word_hashes, width)
            for start, end in pairwise(offsets.tolist()):
                if end - start < width:
                    yield hash_ngrams(word_hashes[start:end], end - start)
                else:
                    yield distinct(ngram_hashes[start : end - width + 1])

    def tokens(self, text: bytes) -> np.ndarray:
        """Return a text's shingle set as sorted 64-bit hashes."""
        return next(self.token_sets([text]))

    def is_link(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check which pairs of sets meet the Jaccard threshold, using integer arithmetic."""
        return self._whole * overlaps >= self._part * (size_sums - overlaps)

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size a set needs to be similar to a set of ``size``."""
        return -(-size * self._part // self._whole)

    def bands(self, size: int) -> range:
        """Return the bands that can hold matches no larger than ``size``, ending with its own."""
        min_band = bisect_left(self._band_ends, self.smallest_partner(size))
        return range(min_band, bisect_left(self._band_ends, size) + 1)

    def distance_down(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance to a match in ``band`` no larger than ``size``."""
        size_sum = size + min(size, self._band_ends[band])
        return size_sum * (self._whole - self._part) // (self._whole + self._part)

    def distance_up(self, size: int) -> int:
        """Return the maximum Hamming distance from a set of ``size`` to any match."""
        return size * (self._whole - self._part) // self._part

    def segments(self, tokens: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition a set into a band's segments and return each segment's signature and size.

        A signature is a sum of tokens, so deleting a token subtracts it. There are more segments
        than probes, which lets probe allocation skip empty and frequent segments.
        """
        num_segments = self.distance_up(self._band_ends[band]) * 5 // 4 + 5
        segment_ids = ((tokens >> 32) * np.uint64(num_segments) >> 32).view(np.int64)
        if band not in self._empty_signatures:
            seeds = np.arange(band << 40, (band << 40) + num_segments, dtype=np.uint64)
            self._empty_signatures[band] = mix64(seeds)
        signatures = self._empty_signatures[band].copy()
        np.add.at(signatures, segment_ids, tokens)
        return signatures, np.bincount(segment_ids, minlength=num_segments)


class _InvertedIndex:
    """Maps each signature to a posting list with the indices of the sets that contain it."""

    def __init__(self, signatures_by_set: list[np.ndarray]):
        signatures = np.concatenate(signatures_by_set)
        set_ids = np.repeat(
            np.arange(len(signatures_by_set)), list(map(len, signatures_by_set))
        )
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._owners = set_ids[order]

    def find(self, signatures: np.ndarray) -> np.ndarray:
        """Return the start and length of each signature's posting list as a two-row array."""
        starts = self._signatures.searchsorted(signatures)
        return np.array(
            [starts, self._signatures.searchsorted(signatures, "right") - starts]
        )

    def read(self, ranges: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists for ranges located by ``find``."""
        return self._owners[concat_ranges(*ranges)]


class SegmentIndex:
    """Indexes the segments and one-deletion neighbourhoods of a block of texts in one band."""

    def __init__(
        self, scheme: PartitionScheme, band: int, ids: np.ndarray, texts: list[bytes]
    ):
        self._partitioning = scheme
        self._band = band
        self._ids = ids
        exact_sigs = []
        deletion_sigs = []
        encoded_sets = []
        vocab = defaultdict(count_up().__next__)
        for text, tokens in zip(texts, scheme.token_sets(texts)):
            signatures, sizes = scheme.segments(tokens, band)
            exact_sigs.append(signatures)
            deletion_sigs.append(signatures.repeat(sizes) - tokens)
            shingle_ids = map(vocab.__getitem__, scheme.shingles(text))
            encoded_sets.append(distinct(np.fromiter(shingle_ids, np.int64)))
        self._numbered = dict(zip(texts, encoded_sets))
        self._whole = _InvertedIndex(exact_sigs)
        self._shortened = _InvertedIndex(deletion_sigs)
        self._numbers = vocab
        self._shingles = np.concatenate(encoded_sets)
        self._sizes = np.array(list(map(len, encoded_sets)))
        self._starts = np.cumsum(self._sizes) - self._sizes

    def partners(
        self, query_id: int, text: bytes, tokens: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the indices of similar texts that precede the query in (size, id) order."""
        tokens = self._partitioning.tokens(text) if tokens is None else tokens
        candidates = self._candidates(tokens)
        size = len(tokens)
        sizes = self._sizes[candidates]
        precedes = (sizes < size) | (sizes == size) & (self._ids[candidates] < query_id)
        candidates = candidates[
            precedes & (sizes >= self._partitioning.smallest_partner(size))
        ]
        return self._verified(candidates, text) if len(candidates) else candidates

    def likely_partners(
        self, query_id: int, text: bytes, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the indices of other similar texts of any size; larger ones may be missed."""
        candidates = self._candidates(tokens)
        candidates = candidates[self._ids[candidates] != query_id]
        return self._verified(candidates, text) if len(candidates) else candidates

    def _candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Generate candidates by greedily allocating probes to the shortest posting lists."""
        signatures, sizes = self._partitioning.segments(tokens, self._band)
        count = len(signatures)
        segment_ids = np.arange(count).repeat(sizes)
        exact = self._whole.find(signatures)
        insertions = self._shortened.find(signatures)
        deletions = self._whole.find(signatures[segment_ids] - tokens)
        second_probe_cost = insertions[1] + np.bincount(
            segment_ids, deletions[1], count
        )
        # A segment's second probe can only be allocated after its first.
        costs = np.concatenate([exact[1], np.maximum(exact[1], second_probe_cost)])
        num_probes = self._partitioning.distance_down(len(tokens), self._band) + 1
        probes = np.bincount(
            np.argsort(costs, kind="stable")[:num_probes] % count, minlength=count
        )
        postings = [
            self._whole.read(exact[:, probes > 0]),
            self._shortened.read(insertions[:, probes > 1]),
            self._whole.read(deletions[:, probes[segment_ids] > 1]),
        ]
        return distinct(np.concatenate(postings))

    def _verified(self, candidates: np.ndarray, text: bytes) -> np.ndarray:
        # Most query texts are also indexed in this block, so their shingles are already encoded.
        if (shingle_ids := self._numbered.get(text)) is None:
            query = set(self._partitioning.shingles(text))
            shingle_ids = np.fromiter(
                map(self._numbers.get, query, repeat(-1)), np.int64, len(query)
            )
        in_query = np.zeros(len(self._numbers) + 1, bool)
        sizes = self._sizes[candidates]
        in_query[shingle_ids] = True
        hits = in_query[self._shingles[concat_ranges(self._starts[candidates], sizes)]]
        overlaps = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            self._partitioning.is_link(overlaps, sizes + len(shingle_ids))
        ]
