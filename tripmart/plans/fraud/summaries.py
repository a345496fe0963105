"""Approximate seat statistics from bounded-size sketches, and sampling for manual review."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import HOUR, micros_between
from tripmart.operators.ordered import stratified_sample
from tripmart.plans.disputes.orders import (
    flag_disputed,
    aggregate_orders,
    with_disputes,
)
from tripmart.schemas import CARD_KEY

_QUANTILES = {"p10_hours": 0.1, "p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def lead_time_quantiles(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Estimate quantiles of hours from payment to departure, by platform and dispute flag."""
    hours = micros_between(F.col("pay_created_at"), F.col("res_departure_at")) / HOUR
    valid_seats = seats.dropna(subset=["pay_created_at", "res_departure_at"])
    lead_times = valid_seats.select(
        "ord_id", "sales_platform_group", hours.alias("hours")
    )
    estimates = F.percentile_approx(
        "hours", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        flag_disputed(lead_times, webhooks, "is_disputed")
        .groupBy("sales_platform_group", "is_disputed")
        .agg(F.expr("count(*) AS seats"), estimates.alias("estimates"))
        .withColumns({name: F.get("estimates", i) for i, name in enumerate(_QUANTILES)})
        .drop("estimates")
    )


def frequent_cards(seats: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all cards with at least ``min_share`` of card-paid seats, and none below half that.

    Each task builds one frequent-items sketch, so card rows are never shuffled. With k counters,
    the error is at most 3.5 / k of the total seat count, here a quarter of ``min_share``.
    """
    counters = math.ceil(3.5 / (min_share / 4))
    threshold = min_share * 3 / 4
    card_json = F.to_json(F.array(*[F.col(name).cast("string") for name in CARD_KEY]))
    sketches = (
        seats.dropna(subset=list(CARD_KEY))
        .select(
            card_json.alias("card"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(card, {counters}) sketch"),
            F.expr("count(*) seats"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global sketch merge would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {counters}) AS sketch"),
        F.expr("sum(seats) AS total_seats"),
    )
    top_k = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (card, seats)"
    return (
        merged.selectExpr(top_k, "total_seats")
        .filter(F.col("seats") >= F.col("total_seats") * threshold)
        .withColumn("card", F.from_json("card", "array<string>"))
        .selectExpr(
            "card[0] AS pay_bin",
            "card[1] AS pay_last_4",
            "CAST(card[2] AS date) AS pay_holder_birthdate",
            "seats",
            "total_seats",
        )
    )


def review_sample(
    seats: DataFrame,
    webhooks: DataFrame,
    disputed_one_in: int = 5,
    undisputed_one_in: int = 50,
) -> DataFrame:
    """Sample orders deterministically per platform, weighted to offset oversampling of disputes."""
    orders = with_disputes(
        aggregate_orders(seats, "sales_platform_group"), webhooks
    ).selectExpr("ord_id", "sales_platform_group", "was_disputed AS is_disputed")
    one_in = F.when(F.col("is_disputed"), disputed_one_in).otherwise(undisputed_one_in)
    sample = stratified_sample(
        orders, ["sales_platform_group", "is_disputed"], "ord_id", one_in
    )
    return sample.withColumnRenamed("stratum_size", "stratum_orders")
