"""Exact order-based operations on groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import union_all
from tripmart.operators.running import before, whole, with_running_aggregates


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's sort and value columns.

    The struct is null for a group's first row. ``order_by`` must be unique within a group.
    """
    return with_running_aggregates(
        df, keys, order_by, previous=before(F.max, F.struct(*order_by, *value_cols))
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``latest`` struct: the time and values of the key's latest fact at or before the row.

    Both sides have the columns ``keys`` and ``time_col``; a null in any of them never matches. Ties
    on time resolve to the fact with the greatest values. The two sides are unioned and sorted
    together, so a row never matches more than one fact.
    """
    max_fact = F.max(F.struct(time_col, *value_cols)).alias("_fact")
    deduped_facts = (
        facts.dropna(subset=[*keys, time_col]).groupBy(*keys, time_col).agg(max_fact)
    )
    # The hash is a tiebreaker that lets rows with the same key and time be split across slices.
    probe_df = df.withColumn("_turn", F.xxhash64(*df.columns))
    combined = union_all([probe_df, deduped_facts])
    with_latest = with_running_aggregates(
        combined, keys, [time_col, "_turn"], latest=before(F.max, "_fact")
    )
    return with_latest.filter("_turn IS NOT NULL").drop("_turn", "_fact")


def totals_with_median(
    df: DataFrame, keys: Sequence[str], value: str, **totals: Column
) -> DataFrame:
    """Compute the additive aggregates ``totals`` and the exact median of non-null values per group.

    ``lower_median`` and ``upper_median`` are the two middle values, equal for an odd count, and
    ``median`` is their mean; ``least`` is the minimum. Spark's built-in exact median collects a
    group's values in one task's memory, so this uses cumulative counts over a histogram instead.
    """
    histogram = df.groupBy(*keys, value).agg(
        F.count(value).alias("_count"),
        *[total.alias(name) for name, total in totals.items()],
    )
    cumulative = with_running_aggregates(
        histogram,
        keys,
        [value],
        _below=before(F.sum, "_count"),
        _all=whole(F.sum, "_count"),
    )

    def value_at_rank(rank: str) -> Column:
        return F.expr(
            f"max(if(_below < {rank} AND {rank} <= _below + _count, `{value}`, NULL))"
        )

    summary = cumulative.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in totals],
        F.min(value).alias("least"),
        value_at_rank("(_all + 1) div 2").alias("lower_median"),
        value_at_rank("(_all + 2) div 2").alias("upper_median"),
    )
    return summary.withColumn("median", F.expr("lower_median / 2 + upper_median / 2"))


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    sampling_interval: Column,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / sampling_interval)`` rows from each stratum.

    Rows are selected by a hash of the unique column ``id_col``, so the sample is deterministic
    regardless of partitioning or row order. Adds ``stratum_size`` and the sampling ``weight``.
    """
    ranked = with_running_aggregates(
        df,
        strata,
        [F.xxhash64(F.lit(seed), id_col), id_col],
        _ahead=before(F.sum, F.lit(1)),
        stratum_size=whole(F.sum, F.lit(1)),
    )
    sample_size = F.ceil(F.col("stratum_size") / sampling_interval)
    sampled = ranked.filter(F.col("_ahead") < sample_size).drop("_ahead")
    return sampled.withColumn("weight", F.col("stratum_size") / sample_size)
