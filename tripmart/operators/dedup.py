"""Deterministic deduplication. All functions treat null keys as equal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark pushes a limit on ``row_number`` into each input task before the shuffle, so a key
    contributes at most ``n`` rows per task regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {n}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, both within and across micro-batches.

    A streaming ``distinct`` shuffles every row, sending all duplicates of a row to one task.
    To limit skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).distinct()


def dedup_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row counting the rows read, removed and kept by deduplicating on ``keys``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    total_count = F.coalesce(F.sum("_copies"), F.lit(0))
    distinct_count = F.count("*")
    return key_counts.agg(
        total_count.alias("records_read"),
        (total_count - distinct_count).alias("records_removed"),
        distinct_count.alias("records_kept"),
    )
