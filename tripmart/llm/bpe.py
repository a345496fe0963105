"""Byte-level BPE encoding and decoding without a shuffle.

Each task pre-tokenizes a batch of texts into words and encodes each distinct word once. Merging is
vectorized across words using an index from each adjacent token pair to its positions. Merges are
applied in rank order, each at all of its positions at once, and only the position lists of
neighbouring pairs are updated.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import run_start_mask, distinct
from tripmart.llm.rows import ColumnIsolator, valid_text, with_batch_result
from tripmart.llm.vocabulary import SPACE, Vocabulary

# Suffixes that form a contraction with a word-initial apostrophe.
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")
_SENTINEL = -1


def encode(docs: DataFrame, vocabulary: Vocabulary, chained: bool = False) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, replacing any existing column of that name.

    No special tokens are inserted, but those present in the text map to their own ids. Null or
    empty text yields no tokens, invalid UTF-8 is treated as U+FFFD, and nothing is truncated. Each
    input row, including duplicates, yields one output row, so empty input gives an empty result.

    With ``chained``, ids consumed only by ``decode`` are passed to it within the Python worker.
    """
    isolator = ColumnIsolator(docs, "text")
    encoded = with_batch_result(
        isolator.rows,
        lambda texts: encode_batch(texts, vocabulary),
        "array<int>",
        valid_text(),
        chained=chained,
    )
    return isolator.restore(encoded, ids=F.col("result"))


def decode(df: DataFrame, vocabulary: Vocabulary, chained: bool = False) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    Special tokens are preserved. Null and unknown ids are skipped, a null or empty list yields an
    empty string, and invalid UTF-8 becomes U+FFFD. Each input row yields one output row.

    With ``chained``, also add ``round_trip``, a struct of ``ids`` and ``decoded`` that a
    downstream Arrow UDF can consume in the same Python worker.
    """

    def decode_to_struct(ids: pa.Array) -> pa.Array:
        fields = {"ids": ids} if chained else {}
        fields["decoded"] = decode_batch(ids, vocabulary)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    isolator = ColumnIsolator(df, "ids")
    result_type = "ids array<int>, decoded string" if chained else "decoded string"
    decoded = with_batch_result(
        isolator.rows, decode_to_struct, result_type, "ids", chained=chained
    )
    extra_columns = {"round_trip": F.col("result")} if chained else {}
    return isolator.restore(decoded, decoded=F.col("result.decoded"), **extra_columns)


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a batch of texts into lists of token ids."""
    data, text_offsets = _concat_with_offsets(texts)
    word_offsets = _find_word_boundaries(data, text_offsets, vocabulary).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    tokens = _PairIndex(words.dictionary, vocabulary).merge_all().take(words.indices)
    list_offsets = tokens.offsets.take(word_offsets.searchsorted(text_offsets))
    return pa.ListArray.from_arrays(list_offsets, tokens.values)


def decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists into texts."""
    ids = id_lists.flatten().fill_null(_SENTINEL).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    data, token_offsets = _concat_with_offsets(
        vocabulary.spellings.take(pa.array(ids, mask=is_unknown))
    )
    list_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    offsets = [0, *token_offsets[list_ends].tolist()]
    return pa.array(
        [str(data[a:b], "utf-8", "replace") for a, b in pairwise(offsets)], pa.string()
    )


def _concat_with_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each string's start, then the final end."""
    strings = strings.cast(pa.binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word.

    A word is a contraction, a run of whitespace, or a run of letters, digits or other symbols
    with an optional leading space. Words never cross text or special token boundaries.
    """
    special_spans = _find_special_token_spans(data, text_offsets, vocabulary)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[
        np.array(special_spans, int).ravel()
    ] = True

    char_classes = vocabulary.kinds_of_bytes(data)
    is_word_start = np.append(run_start_mask(char_classes), True)
    after_space = (
        np.flatnonzero((char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE)) + 1
    )
    after_space = after_space[~is_hard_boundary[after_space]]
    is_word_start[after_space[data[after_space - 1] == ord(" ")]] = False
    last_space = after_space - 1
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    is_word_start[last_space] = True
    is_word_start |= is_hard_boundary[: len(is_word_start)]

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    return np.flatnonzero(is_word_start)


def _find_special_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    if not vocabulary.specials:
        return []
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    bounds = pairwise(text_offsets.tolist())
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(data, start, end)
    ]


class _PairIndex:
    """Words stored as doubly linked token lists, with pair positions indexed by merge rank.

    Positions made stale by earlier merges are removed lazily when their rank is processed. A
    trailing sentinel position represents a missing neighbour.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        data, self._edges = _concat_with_offsets(words)
        self._tokens = np.append(vocabulary.byte_ids[data], np.int32(_SENTINEL))
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[self._edges[1:] - 1] = self._previous[self._edges[:-1]] = _SENTINEL
        for token_bytes, token_id in vocabulary.specials.items():
            if (word_idx := pc.index(words, token_bytes).as_py()) >= 0:
                self._tokens[self._edges[word_idx] : self._edges[word_idx + 1]] = (
                    _SENTINEL
                )
                self._tokens[self._edges[word_idx]] = token_id
        self._positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._active_ranks: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        remaining = np.flatnonzero(self._tokens != _SENTINEL)
        return pa.ListArray.from_arrays(
            remaining.searchsorted(self._edges), self._tokens[remaining]
        )

    def _merge(self, rank: int) -> None:
        tokens, next_pos = self._tokens, self._next
        left, right, merged = self._vocabulary.merges[rank].tolist()
        left_pos = distinct(np.concatenate(self._positions.pop(rank)))
        left_pos = left_pos[
            (tokens[left_pos] == left) & (tokens[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            indices = np.arange(len(left_pos))
            overlaps = np.append(False, next_pos[left_pos[:-1]] == left_pos[1:])
            left_pos = left_pos[
                (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
            ]
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = merged, _SENTINEL
        next_pos[left_pos] = next_pos[right_pos]
        self._previous[next_pos[left_pos]] = left_pos
        prev_pos = self._previous[left_pos]
        self._enter(np.concatenate([prev_pos[prev_pos != _SENTINEL], left_pos]))

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        ranks = self._vocabulary.ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_start_mask(ranks))
        rank_spans = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), rank_spans):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])
