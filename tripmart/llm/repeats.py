"""Find duplicates among a corpus's many small keys without shuffling any text.

Most keys are unique, and a Spark row per key would be several times the size of the key itself.
Keys are therefore packed into binary arrays for the shuffle, one row per task and bucket. The
bucket count scales with the corpus to keep each bucket at about a million keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import run_start_mask, mix64
from tripmart.llm.rows import (
    parse_arrow_schema,
    limit_arrow_batch_bytes,
    get_shuffle_partitions,
    text_bytes,
)

_KEYS_AT_ONCE = 1 << 20
_PACKED_TYPES = {"keys": np.uint32, "doc_ids": np.int64, "places": np.int32}


def find_duplicate_keys(
    docs: DataFrame,
    key_func: Callable[..., np.ndarray],
    keys_per_byte: float,
    prepare: Callable[[list[bytes]], Iterable] = iter,
) -> DataFrame:
    """Return ``(doc_id, repeated)`` with the positions of duplicate keys in ``key_func(text)``.

    Keys must be well-distributed unsigned 64-bit hashes; ``keys_per_byte`` estimates their count
    per byte of text. There are no false negatives, and about one unique key in 4,000 is a false
    positive. Documents without duplicate keys are omitted. ``prepare`` preprocesses texts in
    batches, and its output for each text is passed to ``key_func``.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", text_bytes())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        2 * get_shuffle_partitions(docs),
        int(total_bytes * keys_per_byte) // _KEYS_AT_ONCE,
    )
    result_schema = "doc_id long, repeated array<int>"
    arrow_schema = parse_arrow_schema(result_schema)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, keys, buffer_size = [], [], 0
        for batch in batches:
            prepared = prepare(batch["text"].to_pylist())
            for doc_id, text in zip(batch["doc_id"].to_pylist(), prepared):
                doc_ids.append(doc_id)
                keys.append(key_func(text))
                buffer_size += max(len(keys[-1]), 16)
                if buffer_size >= _KEYS_AT_ONCE:
                    yield _pack_by_key(doc_ids, keys, num_buckets)
                    doc_ids, keys, buffer_size = [], [], 0
        if buffer_size:
            yield _pack_by_key(doc_ids, keys, num_buckets)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        keys, doc_ids, positions = _unpack(bucket, "keys", "doc_ids", "places")
        is_duplicate = _find_duplicates(keys)[0] | (positions < 0)
        doc_ids = doc_ids[is_duplicate]
        positions = np.maximum(positions, ~positions)[is_duplicate]
        doc_buckets = mix64(doc_ids.view(np.uint64)) % np.uint64(num_buckets)
        return pa.table(_pack(doc_buckets, doc_ids=doc_ids, places=positions))

    def group_by_doc_id(bucket: pa.Table) -> pa.Table:
        doc_ids, positions = _unpack(bucket, "doc_ids", "places")
        order = np.argsort(doc_ids)
        run_starts = np.flatnonzero(run_start_mask(doc_ids[order]))
        position_lists = pa.ListArray.from_arrays(
            np.append(run_starts, len(order)), positions[order]
        )
        return pa.table(
            [doc_ids[order[run_starts]], position_lists], schema=arrow_schema
        )

    # Sort deterministically so that a retried task produces the same packed rows.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partition_keys, "bucket long, keys binary, doc_ids binary, places binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_duplicates, "bucket long, doc_ids binary, places binary"
        )
        .groupBy("bucket")
        .applyInArrow(group_by_doc_id, result_schema)
    )


def _pack_by_key(
    doc_ids: list[int], key_arrays: list[np.ndarray], buckets: int
) -> pa.RecordBatch:
    """Pack the keys of a batch of documents, sending each distinct key to its bucket once.

    Duplicates within the batch are flagged by bitwise-inverting their positions. Occurrences after
    the first need no comparison, so they are salted across all buckets to avoid hot-key skew.
    """
    keys = np.concatenate(key_arrays)
    positions = np.concatenate(
        [np.arange(len(doc_keys), dtype=np.int32) for doc_keys in key_arrays]
    )
    key_doc_ids = np.repeat(np.array(doc_ids, np.int64), list(map(len, key_arrays)))
    is_duplicate, repeat_indices = _find_duplicates(keys)
    positions[is_duplicate] = ~positions[is_duplicate]
    keys[repeat_indices] = mix64(
        keys[repeat_indices] + repeat_indices.astype(np.uint64)
    )
    return _pack(
        (keys >> 32) % np.uint64(buckets),
        keys=keys,
        doc_ids=key_doc_ids,
        places=positions,
    )


def _find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicate keys and the indices of occurrences after each key's first."""
    order = np.argsort(keys)
    is_start = run_start_mask(keys[order])
    in_duplicate_run = ~is_start
    in_duplicate_run[:-1] |= ~is_start[1:]
    positions = order[in_duplicate_run]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[positions] = True
    is_later_occurrence = is_duplicate.copy()
    is_later_occurrence[
        np.minimum.reduceat(positions, np.flatnonzero(is_start[in_duplicate_run]))
    ] = False
    return is_duplicate, np.flatnonzero(is_later_occurrence)


def _pack(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    # A stable sort keeps equal ids adjacent within each bucket, which improves compression.
    sort_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    buckets = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(run_start_mask(buckets))
    packed = {"bucket": pa.array(buckets[run_starts])}
    for name, values in columns.items():
        chunks = np.split(values.astype(_PACKED_TYPES[name])[order], run_starts)[1:]
        packed[name] = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return pa.record_batch(packed)


def _unpack(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(packed[name].to_pylist()), _PACKED_TYPES[name])
        for name in names
    ]
