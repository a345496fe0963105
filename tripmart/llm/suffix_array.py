"""Suffix and LCP arrays, built by each task to index one shard of passages."""

from __future__ import annotations

import numpy as np

from tripmart.llm.arrays import run_start_mask, concat_ranges

# At this bit width, two ranks and a position pack into one int64, which NumPy sorts fastest.
_RANK_BITS = 21
MAX_BYTES = (1 << _RANK_BITS) - 1


def window_classes(text: bytes, length: int) -> np.ndarray:
    """Return a class id per position, shared by positions that start the same ``length`` bytes."""
    if len(text) > MAX_BYTES:
        raise ValueError(f"a shard holds {MAX_BYTES} bytes at most, not {len(text)}")
    symbols = np.append(np.frombuffer(text, np.uint8) + np.uint16(1), np.uint16(0))
    suffixes = build_suffix_array(symbols)
    lcp = compute_lcp_array(symbols[suffixes - 1], length)
    classes = np.empty(len(symbols), np.int64)
    classes[suffixes] = np.cumsum(lcp < length)
    return classes[:-1]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, from 9-bit symbols that end in a unique zero."""
    positions = np.arange(len(symbols))
    keys = sum(
        np.roll(symbols, -shift).astype(np.int64) << 9 * (3 - shift)
        for shift in range(4)
    )
    ranks, prefix_length = np.empty_like(positions), 4
    while True:
        packed = np.sort(keys << _RANK_BITS | positions)
        suffixes = packed & MAX_BYTES
        is_new_rank = run_start_mask(packed >> _RANK_BITS)
        if is_new_rank.all():
            return suffixes
        ranks[suffixes] = np.cumsum(is_new_rank) - 1
        keys = ranks << _RANK_BITS | np.roll(ranks, -prefix_length)
        prefix_length *= 2


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``limit``.

    Uses only the Burrows-Wheeler transform, as in Beller et al., "Computing the longest common
    prefix array based on the Burrows-Wheeler transform" (2013). Suffixes that share a prefix form
    an interval. Intervals are extended backward one symbol at a time, breadth first, so the first
    one to end at a row gives that row's LCP value, and values are found in increasing order.
    Intervals that end at an already visited row are pruned and the search stops at depth
    ``limit``, so long repeats cost no more than short ones.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[by_symbol] = np.arange(size)
    same_symbol = ~run_start_mask(bwt[by_symbol])[1:]
    prev_occurrence = np.full(size, -1)
    next_occurrence = np.full(size, size)
    prev_occurrence[by_symbol[1:][same_symbol]] = by_symbol[:-1][same_symbol]
    next_occurrence[by_symbol[:-1][same_symbol]] = by_symbol[1:][same_symbol]
    # Find an interval's distinct symbols from its BWT runs, since repetitive text has few runs.
    is_run_start = run_start_mask(bwt)
    run_ids = np.cumsum(is_run_start) - 1
    run_bounds = np.append(np.flatnonzero(is_run_start), size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    lows, highs = np.array([0]), np.array([size])
    for depth in range(limit):
        first_runs = run_ids[lows]
        counts = run_ids[highs - 1] - first_runs + 1
        runs = concat_ranges(first_runs, counts)
        lows = lows.repeat(counts)
        highs = highs.repeat(counts)
        heads = np.maximum(run_bounds[runs], lows)
        tails = np.minimum(run_bounds[runs + 1], highs) - 1
        # Intervals at the same depth are disjoint, so sorting pairs their starts with their ends.
        lows = np.sort(lf_mapping[heads[prev_occurrence[heads] < lows]])
        highs = np.sort(lf_mapping[tails[next_occurrence[tails] >= highs]]) + 1
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = depth
        if not len(lows):
            break
    return lcp[:size]
