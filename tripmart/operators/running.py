"""Skew-tolerant running aggregates over groups of any size.

A window function sends an entire group to one task, which does not scale for a card or an account
that holds a third of all rows. ``with_running_aggregates`` detects such groups by sampling and
range-partitions each into slices by its sort order. Each slice gets its own window, and the
contribution of the other slices is joined in from a table with one row per slice. Sampling only
determines the slice boundaries: results are exact and do not depend on where they fall.

Running sums, row numbers, ranks, medians, lag and as-of joins all build on this.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count, takewhile
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import MaterializedResult, materialize

# Session setting that overrides every caller's ``min_slice_rows``.
MIN_SLICE_ROWS_SETTING = "spark.tripmart.minSliceRows"
# Caps the number of slice boundaries, and therefore the size of every table broadcast here.
_MAX_SLICES = 60_000
_SAMPLES_PER_SLICE = 32
_BASE = 16
_SLICE, _IS_CUT = "_slice", "_is_cut"

Aggregate = Callable[[Column], Column]


class Measure(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame within the row's group."""

    aggregate: Aggregate
    value: Column | str
    scope: Literal["before", "through", "after", "whole"]


def before(aggregate: Aggregate, value: Column | str) -> Measure:
    """Aggregate over the group's preceding rows. If there are none, sum is 0 and min/max null."""
    return Measure(aggregate, value, "before")


def through(aggregate: Aggregate, value: Column | str) -> Measure:
    """Aggregate over the preceding rows, the current row and any rows tied with it."""
    return Measure(aggregate, value, "through")


def after(aggregate: Aggregate, value: Column | str) -> Measure:
    """Aggregate over the group's following rows."""
    return Measure(aggregate, value, "after")


def whole(aggregate: Aggregate, value: Column | str) -> Measure:
    """Aggregate over all rows in the group."""
    return Measure(aggregate, value, "whole")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    min_slice_rows: int = 100_000,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, grouping by ``keys`` and treating null keys as equal.

    ``order_by`` sorts ascending with nulls first; tied rows have no defined order and always share
    a slice. Without keys, all rows form one group. Groups of up to ``min_slice_rows`` rows are
    not split.
    """
    if not keys:
        single_group = df.withColumn("_everything", F.lit(0))
        result = with_running_aggregates(
            single_group, ["_everything"], order_by, min_slice_rows, **measures
        )
        return result.drop("_everything")
    materialized = materialize(df)
    boundaries = _compute_slice_boundaries(materialized, keys, order_by, min_slice_rows)
    if boundaries is None:
        columns = {
            name: _merge(m, _aggregate_over_window(m, keys, order_by))
            for name, m in measures.items()
        }
        return materialized.rows.withColumns(columns)

    sliced = _assign_slice_ids(materialized.rows, boundaries, keys, order_by)
    slice_key = [*keys, _SLICE]
    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    slice_totals = (
        sliced.filter(_IS_CUT)
        .groupBy(*slice_key)
        .agg(*[m.aggregate(m.value).alias(name) for name, m in carry_measures.items()])
    )
    cross_slice_totals = slice_totals.withColumns(
        {
            name: _aggregate_over_window(_cross_slice_measure(m, name), keys, [_SLICE])
            for name, m in carry_measures.items()
        }
    )
    columns = {
        name: _merge(
            measure,
            _aggregate_over_window(measure, slice_key, order_by),
            F.col(f"_carried_{name}"),
        )
        for name, measure in measures.items()
    }
    joined = skew_join(sliced, F.broadcast(cross_slice_totals), slice_key, "left")
    return joined.withColumns(columns).drop(_SLICE, _IS_CUT, *carry_measures)


def _aggregate_over_window(
    measure: Measure, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    # Treat following rows as the preceding rows in reverse order, because Spark recomputes a
    # frame ending at UNBOUNDED FOLLOWING for every row.
    direction = F.desc if measure.scope == "after" else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    if measure.scope != "through":
        frame_end = Window.unboundedFollowing if measure.scope == "whole" else -1
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return measure.aggregate(measure.value).over(window)


def _cross_slice_measure(measure: Measure, slice_total_col: str) -> Measure:
    # Tied rows always share a slice, so only preceding slices contribute to a "through" measure.
    scope = "before" if measure.scope == "through" else measure.scope
    return Measure(measure.aggregate, slice_total_col, scope)


def _merge(
    measure: Measure, local_agg: Column, cross_slice_agg: Column | None = None
) -> Column:
    """Combine the within-slice aggregate with the group's cross-slice aggregate, if any."""
    if cross_slice_agg is None:
        result = local_agg
    elif measure.scope == "whole":
        result = F.coalesce(cross_slice_agg, local_agg)
    elif measure.aggregate is F.sum:
        result = F.coalesce(local_agg, F.lit(0)) + F.coalesce(cross_slice_agg, F.lit(0))
    else:
        result = {F.min: F.least, F.max: F.greatest}[measure.aggregate](
            local_agg, cross_slice_agg
        )
    return F.coalesce(result, F.lit(0)) if measure.aggregate is F.sum else result


def _compute_slice_boundaries(
    materialized: MaterializedResult,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    min_slice_rows: int,
) -> MaterializedResult | None:
    """Return slice boundaries, numbered ``_n`` per oversized group, or None if there are none."""
    conf = materialized.rows.sparkSession.conf
    effective_min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows)))
    if materialized.row_count <= effective_min_rows:
        return None
    num_slices = min(_MAX_SLICES, 4 * int(conf.get("spark.sql.shuffle.partitions")))
    rows_per_slice = max(effective_min_rows, materialized.row_count // num_slices)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sort_keys = materialized.rows.select(*keys, F.struct(*order_by).alias("_cut"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    ranked_sample = sort_keys.sample(
        fraction=stride / rows_per_slice, seed=0
    ).withColumn("_n", row_number)
    boundaries = ranked_sample.filter(f"_n % {stride} = 0").withColumn(
        "_n", F.expr(f"_n div {stride}")
    )
    materialized_boundaries = materialize(boundaries)
    return materialized_boundaries if materialized_boundaries.row_count else None


def _assign_slice_ids(
    df: DataFrame,
    boundaries: MaterializedResult,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Assign slice IDs by counting the boundaries at or before each row, and flag split groups.

    A multi-level search finds the ID one base-``_BASE`` digit at a time: a row is compared with a
    few widely spaced boundaries, then with a few within the matching interval, and so on. Each row
    is therefore joined to only a few boundaries at once, regardless of the total.
    """
    df = df.withColumns({_SLICE: F.lit(0), "_place": F.struct(*order_by)})
    boundary_count_sql = _binary_search(0, _BASE - 1)
    strides = takewhile(
        lambda stride: stride <= boundaries.row_count, (_BASE**n for n in count())
    )
    for stride in reversed(list(strides)):
        offset_sql = f"_n % {stride * _BASE}"
        candidates = (
            boundaries.rows.filter(f"_n % {stride} = 0 AND {offset_sql} > 0")
            .groupBy(*keys, F.expr(f"_n - {offset_sql} AS {_SLICE}"))
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )
        df = skew_join(
            df.drop("_cuts"), F.broadcast(candidates), [*keys, _SLICE], "left"
        )
        df = df.withColumn(
            _SLICE, F.expr(f"{_SLICE} + {stride} * {boundary_count_sql}")
        )
    is_split = F.expr(f"_cuts IS NOT NULL OR {_SLICE} > 0")
    return df.withColumn(_IS_CUT, is_split).drop("_cuts", "_place")


def _binary_search(low: int, high: int) -> str:
    """Build a SQL expression counting the sorted boundaries in ``_cuts`` that are <= ``_place``."""
    if low == high:
        return str(low)
    mid = (low + high) // 2
    upper_sql = _binary_search(mid + 1, high)
    lower_sql = _binary_search(low, mid)
    return f"if(get(_cuts, {mid}) <= _place, {upper_sql}, {lower_sql})"
