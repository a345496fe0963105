"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from tripmart.errors import ParameterError

OTHER, LETTER, DIGIT, SPACE = range(4)
# Unicode has no letters, digits or whitespace beyond its first four planes.
_CLASSIFIED_CODE_POINTS = 0x40000
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Vocabulary(NamedTuple):
    """Lookup tables for encoding and decoding; about 2 MB for 50,000 tokens.

    ``merges`` holds the left, right and merged token IDs, indexed by rank. ``pairs`` holds the
    (left, right) pairs as sorted, packed integers, and ``pair_ranks`` their merge ranks.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    specials: dict[bytes, int]
    merges: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    kinds: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if it has no merge rule."""
        pair_keys = _pack_token_pairs(left, right)
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.pair_ranks[indices], -1)

    def kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
        char_classes = self.kinds[data]
        is_multibyte = data >= 0x80
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[is_multibyte] = self.kinds.take(code_points, mode="clip").repeat(
            byte_lengths
        )
        return char_classes


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file on the driver. Only plain byte-level BPE is supported."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ParameterError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    byte_encoder = _bytes_to_unicode()
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    byte_decoder = {ord(char): byte for byte, char in enumerate(byte_encoder)}
    id_to_bytes = {
        token_id: token_bytes for token_bytes, token_id in special_tokens.items()
    }
    for token_text, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token_text.translate(byte_decoder).encode("latin-1")

    merge_rules = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_rules], np.int32
    ).reshape(-1, 3)
    # Append a max-value sentinel so searchsorted always returns an in-bounds index.
    pairs = np.append(
        _pack_token_pairs(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max
    )
    sort_indices = np.argsort(pairs).astype(np.int32)
    return Vocabulary(
        spellings=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array([vocab[char] for char in byte_encoder], np.int32),
        specials=special_tokens,
        merges=merges,
        pairs=pairs[sort_indices],
        pair_ranks=sort_indices,
        kinds=_classify_code_points(),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


def _pack_token_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


@cache
def _classify_code_points() -> np.ndarray:
    """Return each code point's character class, using the Unicode version of ``tokenizers``.

    Python's own tables use a different version and would split recently added scripts differently.
    """
    code_points = np.r_[:0xD800, 0xE000:_CLASSIFIED_CODE_POINTS]
    characters = "".join(map(chr, code_points.tolist()))
    char_classes = np.full(_CLASSIFIED_CODE_POINTS, OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (DIGIT, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        spans = pre_tokenizers.Split(
            Regex(exclude_pattern), "removed"
        ).pre_tokenize_str(characters)
        for _, (start, end) in spans:
            char_classes[code_points[start:end]] = char_class
    return char_classes
