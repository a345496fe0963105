"""Joins that stay parallel when the join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.scratch import materialize


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that Spark can split the hot keys of ``left``.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join that follows or
    precedes an aggregation on the same key breaks these conditions and leaves the hot key in one
    task. Null-safe keys hash differently from grouping keys, so this join always gets its own
    shuffles. Spark still broadcasts a side if its statistics show that it is small enough.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is small, for non-adaptive plans."""
    return F.broadcast(df) if df.count() <= max_rows else df


def flag_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the row's key exists in ``right``, without join fan-out."""
    right_keys = right.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(left, right_keys, keys, "left").fillna({flag_col: False})


def intersect_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys present in both tables (null-safe). Each task shuffles a key at most once."""
    tagged_keys = left.selectExpr(*keys, "1 AS _side").union(
        right.selectExpr(*keys, "2 AS _side")
    )
    side_masks = tagged_keys.groupBy(*keys).agg(F.expr("bit_or(_side) AS _sides"))
    return side_masks.filter("_sides = 3").drop("_sides")


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], action_col: str
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing all existing rows with a matching key.

    ``action_col`` is 'updated' or 'inserted' for incoming rows and 'kept' for the others.
    ``incoming`` must have one row per key and is read twice, so it should be cheap to read.

    Matching keys are computed first, from the key columns alone. They are usually few enough to
    broadcast, in which case the existing rows are never shuffled. Duplicate keys in ``existing``
    are deduplicated map-side.
    """
    matched_keys = materialize(intersect_keys(existing, incoming, keys)).rows
    unchanged = skew_join(existing, matched_keys, keys, "left_anti").withColumn(
        action_col, F.lit("kept")
    )
    action = F.when(F.col(action_col), "updated").otherwise("inserted")
    upserted = flag_matches(incoming, matched_keys, keys, action_col).withColumn(
        action_col, action
    )
    return upserted.unionByName(unchanged, allowMissingColumns=True)
