"""Route revenue, agency ranking and booking lead time reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import (
    MINUTE,
    micros_between,
    parse_minute,
    floor_to_units,
)
from tripmart.functions.numbers import parse_money
from tripmart.operators.ordered import totals_with_median
from tripmart.operators.running import through, whole, with_running_aggregates
from tripmart.plans.sales import tickets
from tripmart.plans.sales.tickets import CANCELLED, SOLD, SOLD_OR_CANCELLED
from tripmart.schemas import ROUTE_KEY

_TOTAL_TYPE = "decimal(28,2)"
_LEAD_DAYS = {
    "same_day": "<= 0",
    "day_before": "= 1",
    "days_2_7": "BETWEEN 2 AND 7",
    "days_8_30": "BETWEEN 8 AND 30",
    "days_over_30": "> 30",
}


def daily_revenue(tickets_df: DataFrame) -> DataFrame:
    """Aggregate sales, cancellations and daily and rolling 7-day net fare by route and trip date."""
    daily_df = (
        tickets.filter_known_trips(
            tickets.distinct_tickets(tickets_df, SOLD_OR_CANCELLED)
        )
        .withColumn("fare", tickets.fare())
        .groupBy(*ROUTE_KEY, "trip_date")
        .agg(
            F.expr(f"count_if({SOLD}) AS sold"),
            F.expr(f"count_if({CANCELLED}) AS cancelled"),
            F.expr(
                f"CAST(coalesce(sum(if({SOLD}, fare, -fare)), 0) AS {_TOTAL_TYPE}) AS net_fare"
            ),
            F.expr("count_if(fare IS NULL) AS unreadable_fares"),
        )
    )
    # Aggregation leaves one row per route and day, so the date range bounds the partition size.
    window_7d = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-6, 0)
    )
    return daily_df.withColumn(
        "net_fare_7d", F.sum("net_fare").over(window_7d).cast(_TOTAL_TYPE)
    )


def agency_ranking(tickets_df: DataFrame) -> DataFrame:
    """Rank each carrier's agencies by fare revenue, with revenue share and discount counts."""
    agencies_df = (
        tickets.distinct_tickets(tickets_df, f"{SOLD} AND empresa IS NOT NULL")
        .groupBy("empresa", "agenciaid")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(parse_money(F.col("porcentagemdesconto")) > 0).alias(
                "discounted_tickets"
            ),
            F.coalesce(F.sum(tickets.fare()), F.lit(0)).cast(_TOTAL_TYPE).alias("fare"),
        )
    )
    running_totals_df = with_running_aggregates(
        agencies_df,
        ["empresa"],
        ["fare"],
        not_greater=through(F.sum, F.lit(1)),
        agencies=whole(F.sum, F.lit(1)),
        carrier_fare=whole(F.sum, "fare"),
    )
    return running_totals_df.selectExpr(
        *agencies_df.columns,
        "CAST(1 + agencies - not_greater AS int) AS agency_rank",
        "try_divide(double(fare), double(carrier_fare)) AS fare_share",
    )


def booking_curve(tickets_df: DataFrame) -> DataFrame:
    """Compute the booking lead time distribution by route and weekday of travel (Monday is 1)."""
    sold_df = (
        tickets.filter_known_trips(tickets.distinct_tickets(tickets_df, SOLD))
        .withColumn("sold_at", parse_minute(F.col("datahoravenda")))
        .filter("sold_at IS NOT NULL")
    )
    lead_times_df = sold_df.select(
        *ROUTE_KEY,
        F.expr("weekday(trip_date) + 1 AS weekday"),
        F.expr("datediff(trip_date, to_date(sold_at)) AS days"),
        floor_to_units(
            micros_between(F.col("sold_at"), F.col("leaves_at")), MINUTE
        ).alias("minutes"),
    )
    counts = {
        name: F.expr(f"count_if(days {condition})")
        for name, condition in _LEAD_DAYS.items()
    }
    curve_df = totals_with_median(
        lead_times_df, [*ROUTE_KEY, "weekday"], "minutes", **counts
    )
    return curve_df.selectExpr(
        *ROUTE_KEY, "weekday", *counts, "median AS median_lead_minutes"
    )
