"""NumPy utilities for hashing, sliding windows and ranges."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import xxhash

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` values."""
    for covered, step in _doubling_steps(width):
        values = values[:-step] * np.uint64(_GOLDEN_RATIO + 4 * covered) + values[step:]
        values ^= values >> 32
    return mix64(values)


def hash_byte_windows32(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-byte window to 32 bits. Use only where collisions just cost time."""
    values = data.astype(np.uint32) + np.uint32(1)
    for covered, step in _doubling_steps(width):
        values = (
            values[:-step] * np.uint32(pow(0x2C9277B5, covered, 1 << 32))
            + values[step:]
        )
    return (values ^ (values >> 15)) * np.uint32(0x85EBCA6B)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for _, step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield covered, step
        covered += step


def batch_by_bytes(
    texts: Sequence[bytes], target_bytes: int = 1 << 18
) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``target_bytes`` each to amortize NumPy call overhead."""
    start, batch_bytes = 0, 0
    for end, text in enumerate(texts, 1):
        batch_bytes += len(text)
        if batch_bytes >= target_bytes or end == len(texts):
            yield slice(start, end)
            start, batch_bytes = end, 0


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    values = np.sort(values, axis=None)
    return values[run_start_mask(values)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
