from __future__ import annotations

import math
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import get_executed_plan, create_df, values
from tripmart.errors import SchemaError
from tripmart.operators import columns, running
from tripmart.operators.dedup import dedup_counts, keep_first
from tripmart.operators.joins import (
    flag_matches,
    upsert_rows,
    intersect_keys,
    skew_join,
)
from tripmart.operators.ordered import (
    as_of_join,
    stratified_sample,
    totals_with_median,
    with_previous,
)


@pytest.fixture(params=["whole groups", "cut groups"])
def slicing(request, configure):
    if request.param == "cut groups":
        configure({running.MIN_SLICE_ROWS_SETTING: 5})


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, time, id, value) rows with ties and nulls. About half share one hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, None, "a", "b", "c"]
    return [
        (
            rng.choice(keys),
            rng.choice([None, *range(40)]),
            i,
            rng.choice([None, *range(9)]),
        )
        for i in range(500)
    ]


def test_require_columns_reports_all_schema_errors(spark):
    schema = StructType.fromDDL("b string, a bigint")
    assert columns.require_columns(
        create_df(spark, "A b c", [(1, "x", 2)]), schema, "t"
    ).first() == ("x", 1)
    with pytest.raises(SchemaError, match="b is missing; a is string, not bigint"):
        columns.require_columns(create_df(spark, "a", [("1",)]), schema, "t")


def test_conform_to_schema_returns_declared_schema(spark):
    schema = StructType.fromDDL("day date, seats int, price double")
    conformed_df = columns.conform_to_schema(
        create_df(spark, "extra Seats", [(1, "42"), (2, "many")]), schema
    )
    assert (conformed_df.schema, values(conformed_df)) == (
        schema,
        [(None, None, None), (None, 42, None)],
    )


def test_casts_to_string_and_nulls_non_finite_values(spark):
    df = create_df(
        spark, "n x t", [(12, math.inf, "inf"), (None, math.nan, None), (1, -0.5, "")]
    )
    assert values(columns.cast_all_to_string(df, "None"), "n") == ["1", "12", "None"]
    cleaned_df = columns.non_finite_to_null(df, "lost")
    assert values(cleaned_df) == [
        (None, None, None, 1),
        (1, -0.5, "", 0),
        (12, None, "inf", 1),
    ]
    assert values(columns.non_finite_to_null(cleaned_df, "lost"), "lost") == [0, 0, 0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_first_does_not_depend_on_partitioning(spark, skewed, partitions):
    df = create_df(spark, "key time id value", skewed).repartition(partitions)
    last_ids = {key: i for key, _, i, _ in skewed}
    deduped_df = keep_first(df, ["key"], [F.desc("id")])
    assert dict(values(deduped_df, "key", "id")) == last_ids
    assert dedup_counts(df, ["key"]).first() == (500, 495, 5)


def test_keep_first_limits_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    assert "row_number(), 1, Partial" in get_executed_plan(
        keep_first(df, ["key"], ["id"])
    )


def test_skew_join_splits_hot_key_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) key", "xxhash64(id) value"
    )
    counts_df = df.groupBy("key").count()
    totals_df = (
        skew_join(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(totals_df)


def test_intersect_keys_partially_aggregates_before_single_shuffle(spark):
    existing_df = spark.range(0, 9000, 1, 4).selectExpr("if(id % 3 = 0, NULL, id) AS k")
    matched_df = intersect_keys(
        existing_df, create_df(spark, "k", [(None,), (1,), (-1,)]), ["k"]
    )
    assert values(matched_df, "k") == [None, 1]
    _, pre_shuffle_plan = get_executed_plan(matched_df).split(
        "Exchange hashpartitioning"
    )
    assert "partial_bit_or" in pre_shuffle_plan


def test_flag_matches_does_not_duplicate_rows(spark):
    flagged_df = flag_matches(
        create_df(spark, "k", [(1,), (2,)]),
        create_df(spark, "k", [(1,)] * 3),
        ["k"],
        "f",
    )
    assert values(flagged_df) == [(1, True), (2, False)]


def test_upsert_replaces_all_rows_for_matching_key(spark):
    existing_df = create_df(
        spark, "k v", [(None, "old"), (None, "older"), (1, "same"), (1, "same")]
    )
    merged_df = upsert_rows(
        existing_df,
        create_df(spark, "k v", [(None, "new"), (2, "new")]),
        ["k"],
        "action",
    )
    unchanged = (1, "same", "kept")
    assert values(merged_df) == [
        (None, "new", "updated"),
        unchanged,
        unchanged,
        (2, "new", "inserted"),
    ]


def test_running_aggregates_match_brute_force(spark, skewed, slicing):
    frames = {"before": running.before, "after": running.after, "whole": running.whole}
    aggregates = {"sum": F.sum, "min": F.min, "max": F.max}
    measures = {
        f"{f}_{a}": frames[f](aggregates[a], "value")
        for f in frames
        for a in aggregates
    }
    df = create_df(spark, "key time id value", skewed)
    result = running.with_running_aggregates(
        df, ["key"], ["time", "id"], **measures
    ).collect()
    assert len(result) == len(skewed)
    sorted_rows = sorted(
        skewed, key=lambda row: (-1 if row[1] is None else row[1], row[2])
    )
    for row in result:
        group = [other for other in sorted_rows if other[0] == row.key]
        idx = group.index(row[:4])
        for frame, frame_rows in {
            "before": group[:idx],
            "after": group[idx + 1 :],
            "whole": group,
        }.items():
            non_null = [value for *_, value in frame_rows if value is not None]
            expected = (
                sum(non_null),
                min(non_null, default=None),
                max(non_null, default=None),
            )
            assert tuple(row[f"{frame}_{name}"] for name in aggregates) == expected


def test_through_frame_includes_tied_rows(spark, skewed, slicing):
    df = create_df(spark, "key time id value", skewed).fillna(-1)
    result = running.with_running_aggregates(
        df, [], ["time"], rank=running.through(F.sum, F.lit(1))
    ).collect()
    assert all(
        row.rank == sum(other.time <= row.time for other in result) for row in result
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure(
        {running.MIN_SLICE_ROWS_SETTING: 100, "spark.sql.adaptive.enabled": False}
    )
    df = spark.range(40_000).withColumn("key", F.lit("hot"))
    numbered_df = running.with_running_aggregates(
        df, ["key"], ["id"], ahead=running.before(F.sum, F.lit(1))
    )
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(ahead = id) AS right")
    )
    assert sum(values(partition_counts_df, "right")) == 40_000
    assert max(values(partition_counts_df, "right")) < 40_000 / 3


def test_plan_stays_small_with_thousands_of_range_boundaries(spark, configure):
    df = spark.range(20_000)
    configure({running.MIN_SLICE_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 2048})
    numbered_df = running.with_running_aggregates(
        df, [], ["id"], ahead=running.before(F.sum, F.lit(1))
    )
    assert numbered_df.filter("ahead = id").count() == 20_000
    assert len(get_executed_plan(numbered_df)) < 30_000


def test_with_previous_returns_lagged_values(spark, slicing):
    df = create_df(spark, "k n v", [("k", n, None if n % 4 else -n) for n in range(60)])
    actual = values(with_previous(df, ["k"], ["n"], ["v"]), "n", "previous.v")
    assert actual == [(n, 1 - n if n % 4 == 1 else None) for n in range(60)]


def test_as_of_join_matches_brute_force(spark, skewed, slicing):
    left_rows, right_rows = skewed[:300], skewed[300:]
    input_dfs = [
        create_df(spark, "key time id value", rows) for rows in (left_rows, right_rows)
    ]
    actual = dict(
        values(as_of_join(*input_dfs, ["key"], "time", ["id"]), "id", "latest.id")
    )
    assert len(actual) == len(left_rows)
    for key, time, row_id, _ in left_rows:
        candidates = [
            (t, i)
            for k, t, i, _ in right_rows
            if None not in (k, t, time) and k == key and t <= time
        ]
        assert actual[row_id] == max(candidates, default=(None, None))[1]


def test_medians_are_exact(spark, skewed, slicing):
    rows = [*skewed, ("two", 1, 0, 0), ("two", 4, 0, 0), ("none", None, 0, 0)]
    result_df = totals_with_median(
        create_df(spark, "key time id value", rows), ["key"], "time", n=F.count("*")
    )
    for row in result_df.collect():
        times = [time for key, time, *_ in rows if key == row.key]
        non_null = [time for time in times if time is not None]
        assert row.n == len(times)
        assert row.median == (statistics.median(non_null) if non_null else None)
        assert row.lower_median == (
            statistics.median_low(non_null) if non_null else None
        )


def test_stratified_sample_is_exact_and_deterministic(spark, slicing):
    df = spark.createDataFrame(
        pa.table({"id": range(3001), "stratum": [None] * 3000 + ["lone"]})
    )
    sample = values(stratified_sample(df, ["stratum"], "id", F.lit(7)))
    assert sample == values(
        stratified_sample(df.repartition(5), ["stratum"], "id", F.lit(7))
    )
    assert len(sample) == 429 + 1 and sample[-1] == (3000, "lone", 1, 1.0)
    assert sum(weight for *_, weight in sample) == pytest.approx(3001)
    assert 0.4 < sum(row_id < 1500 for row_id, *_ in sample) / 429 < 0.6
