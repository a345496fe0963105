"""Cogroup rows with the blocks they are compared against, salting hot keys to bound task size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripmart.llm.rows import parse_arrow_schema, get_shuffle_partitions, to_arrow_table
from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import materialize

TileComparator = Callable[[pa.Table, pa.Table], Iterable[tuple]]


def split_hot_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    max_weight: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key of ``df`` into slices of about ``max_weight``; replicate ``other_df`` to each.

    Both DataFrames are returned with the slice number in ``salt_col``. ``df`` is scanned twice.
    """
    slice_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(weight) / max_weight).alias("_slices")
    )
    hot_keys = materialize(slice_counts.filter("_slices > 1")).rows
    count = F.coalesce("_slices", F.lit(1))
    salt = F.pmod(F.xxhash64(*df.columns), count)
    all_salts = F.sequence(F.lit(0), count - 1)
    salted = skew_join(df, hot_keys, keys, "left").withColumn(salt_col, salt)
    replicated = skew_join(other_df, hot_keys, keys, "left").withColumn(
        salt_col, F.explode(all_salts)
    )
    return salted.drop("_slices"), replicated.drop("_slices")


def compare_tiles(
    build_df: DataFrame,
    probe_df: DataFrame,
    keys: Sequence[str],
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``keys`` and apply ``compare`` to each key present in both."""
    arrow_schema = parse_arrow_schema(schema)

    def compare_group(build: pa.Table, probe: pa.Table) -> pa.Table:
        return to_arrow_table(
            compare(build, probe) if len(build) and len(probe) else (), arrow_schema
        )

    def group_by_keys(df: DataFrame) -> GroupedData:
        # Alias the columns to avoid ambiguity when both sides derive from the same table. Tiles are
        # expensive for their size, so set the partition count to stop Spark from coalescing them.
        aliased = df.select([F.col(name).alias(name) for name in df.columns])
        return aliased.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)

    return (
        group_by_keys(build_df)
        .cogroup(group_by_keys(probe_df))
        .applyInArrow(compare_group, schema)
    )
