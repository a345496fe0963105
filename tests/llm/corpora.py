"""Small synthetic test corpora and brute-force reference implementations for validating results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMN_NAMES = (
    """id start anchor content result repeated windows spans size copies copy shard
    weight vector _place _carried0 _other_doc_id a.b `x`""".split()
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ],
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records), "an id has several rows"
    return {row[key]: row for row in records}


def read_input_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_input_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in read_input_table(data_dir, "documents").to_pylist()
    }


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 50_000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_repetitive_texts(seed: int) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared lines and passages, and periodic or blank texts."""
    rng = random.Random(seed)
    line = generate_random_text(rng, 9)
    passage = generate_random_text(rng, 60)
    original = generate_random_text(rng, 150)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "é" * 300,
        "ab " * 200,
        f"{passage}\n\n{passage}",
    ]
    texts += [original, original, original.upper(), original.replace(" ", "\x0b")]
    texts += [original.replace(" ", " ")]
    texts += [apply_random_edits(rng, original, rng.randrange(1, 8)) for _ in range(40)]
    texts += [
        f"{generate_random_text(rng, 20)}\n{line}\n{generate_random_text(rng, 20, 3)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_random_text(rng, n)} {passage[: 8 * n]} {generate_random_text(rng, 3)}"
        for n in range(50)
    ]
    texts += [generate_random_text(rng, rng.randrange(1, 30), 2) for _ in range(60)]
    rng.shuffle(texts)
    return dict(zip(range(-30, 10**6, 3), texts))


def reference_byte_dedup(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, tuple]:
    """Return the retained bytes and removed spans for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        result[doc_id] = bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        ), _mask_to_spans(removal_mask)
    return result


def reference_word_dedup(
    texts: Mapping[int, str | None], ngram_size: int
) -> dict[int, tuple]:
    """Return the retained words and removed spans for each document."""
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    ngrams_by_id = {
        doc_id: list(zip(*(words[n:] for n in range(ngram_size))))
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    result = {}
    for doc_id, words in words_by_id.items():
        removal_mask = bytearray(len(words))
        for start, ngram in enumerate(ngrams_by_id[doc_id]):
            if counts[ngram] > 1:
                removal_mask[start : start + ngram_size] = b"\1" * ngram_size
        result[doc_id] = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ], _mask_to_spans(removal_mask)
    return result


def _mask_to_spans(mask: bytearray) -> list[dict]:
    boundaries = [
        n for n, (a, b) in enumerate(zip(b"\0" + mask, mask + b"\0")) if a != b
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def build_shingle_set(text: str | None, width: int) -> set[bytes]:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {b" ".join(words[start : start + width]) for start in starts}


def find_similar_pairs(
    texts: Mapping, width: int, threshold: float
) -> list[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in texts.items()
        if (shingles := build_shingle_set(text, width))
    }
    min_similarity = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := shingle_sets[a] & shingle_sets[b])
        and len(overlap) >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return each node's component ID (the minimum reachable ID) and degree."""
    labels = {node: node for node in ids}
    degrees = Counter(node for edge in edges for node in edge)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: (labels[node], degrees[node]) for node in labels}
