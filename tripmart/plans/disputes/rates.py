"""Dispute rates by segment and cohort. Each order counts once, regardless of its seat count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import DAY, HOUR, parse_date_param, micros_between
from tripmart.plans.disputes.orders import aggregate_orders, with_disputes
from tripmart.plans.mart.rows import trip_scope

SEGMENT_COLUMNS = (
    "sales_platform_group",
    "channel",
    "ope_name",
    "pay_payment_method",
    "pay_card_type",
    "pay_issuing_bank",
)
HORIZON_DAYS = (7, 15, 30, 60, 90, 120, 180)
_LEAD_BANDS = {"under_6h": 6 * HOUR, "under_24h": DAY, "under_7d": 7 * DAY}
_AGE_BANDS = {"under_25": 25, "under_40": 40, "under_60": 60}
_DAYS_PER_YEAR = 365.25


def rate_by_segment(
    seats: DataFrame, webhooks: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the monthly dispute rate, overall and for each value of each dimension."""
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    return (
        with_disputes(aggregate_orders(seats, "pay_created_at", *dimensions), webhooks)
        .selectExpr(
            "trunc(to_date(pay_created_at), 'month') AS pay_month",
            f"stack({len(dimensions) + 1}, {stack_args}, 'all', NULL) AS (dimension, segment)",
            "was_disputed",
            "charged_back",
        )
        .groupBy("pay_month", "dimension", "segment")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(was_disputed) AS disputed_orders"),
            F.expr("count_if(charged_back) AS chargeback_orders"),
        )
        .withColumn("dispute_rate", F.expr("disputed_orders / orders"))
    )


def maturation_curve(
    seats: DataFrame,
    webhooks: DataFrame,
    today: date | str,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compute the dispute rate within each horizon by payment month, over orders that reach it."""
    paid_orders = aggregate_orders(
        seats.filter("pay_created_at IS NOT NULL"), "pay_created_at"
    )
    cohorts = (
        with_disputes(paid_orders, webhooks)
        .withColumn("pay_day", F.to_date("pay_created_at"))
        .groupBy("pay_day", F.expr("datediff(first_received, pay_day) AS delay"))
        .agg(F.expr("count(*) AS orders"))
    )
    cohort_age_days = F.datediff(F.lit(parse_date_param(today)), "pay_day")
    return (
        cohorts.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .withColumn("mature", cohort_age_days >= F.col("horizon_days"))
        .groupBy(F.expr("trunc(pay_day, 'month') AS pay_month"), "horizon_days")
        .agg(
            F.expr("sum(if(mature, orders, 0)) AS mature_orders"),
            F.expr(
                "sum(if(mature AND delay <= horizon_days, orders, 0)) AS disputed_orders"
            ),
        )
        .withColumn("dispute_rate", F.try_divide("disputed_orders", "mature_orders"))
    )


def rate_by_lead_time_and_age(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Compute the dispute rate by lead time, customer age and trip scope, with all subtotals.

    An order's seats can fall in several cube cells, so the counts are not additive. To avoid a
    distinct count for each of the eight grouping sets, orders are pre-aggregated by their set of
    cells (at most fifty per set), and only these few sets are exploded.
    """
    lead_micros = micros_between(F.col("pay_created_at"), F.col("res_departure_at"))
    age_years = (
        F.datediff(F.to_date("pay_created_at"), "cus_birthdate") / _DAYS_PER_YEAR
    )
    dimensions = {
        "lead_band": _band(lead_micros, _LEAD_BANDS, "later"),
        "age_band": _band(age_years, _AGE_BANDS, "older"),
        "tipo_de_viagem": trip_scope(),
    }
    cells = seats.select("ord_id", F.array(*dimensions.values()).alias("cell"))
    order_cells = cells.groupBy("ord_id").agg(
        F.expr("sort_array(collect_set(cell)) AS cells")
    )
    cell_set_counts = (
        with_disputes(order_cells, webhooks)
        .groupBy("cells")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(was_disputed) AS disputed_orders"),
        )
    )
    grouping_sets = product(*[(f"cell[{i}]", "'all'") for i in range(len(dimensions))])
    groupings_sql = ", ".join(
        f"array({', '.join(grouping)})" for grouping in grouping_sets
    )
    group_keys_sql = (
        f"array_distinct(flatten(transform(cells, cell -> array({groupings_sql}))))"
    )
    return (
        cell_set_counts.withColumn("labels", F.explode(F.expr(group_keys_sql)))
        .groupBy(
            *[F.expr(f"labels[{i}] AS {name}") for i, name in enumerate(dimensions)]
        )
        .agg(
            F.expr("sum(orders) AS orders"),
            F.expr("sum(disputed_orders) AS disputed_orders"),
        )
        .withColumn("dispute_rate", F.expr("disputed_orders / orders"))
    )


def _band(
    value: Column, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    band = F.when(F.isnull(value), "unknown")
    for label, upper_bound in upper_bounds.items():
        band = band.when(value < upper_bound, label)
    return band.otherwise(overflow_label)
