"""Forecast each route's daily ticket sales.

Most routes are too sparse to estimate weekly seasonality on their own, so the forecast multiplies
three more stable factors: the network's baseline sales for the weekday, the route's recent share
of network sales, and the route's weekday adjustment relative to the network. A day that was never
loaded is absent from both a share's numerator and denominator, so it is not treated as zero demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import DayRange
from tripmart.operators.joins import skew_join
from tripmart.plans.sales.tickets import SOLD, distinct_tickets, filter_known_trips
from tripmart.schemas import ROUTE_KEY
from tripmart.sources.scratch import materialize

# Decay half-lives in days: services start and stop quickly, but weekly seasonality changes slowly.
_SHARE_HALF_LIFE = 5
_PATTERN_HALF_LIFE = 42
# The network baseline for a weekday is its median sales over this many recent weeks.
_USUAL_WEEKS = 3
# Smoothing prior: the ticket count at which route and network weekday patterns have equal weight.
_PRIOR_TICKETS = 2


def forecast_demand(tickets: DataFrame, days: DayRange) -> DataFrame:
    """Return a ``forecast`` from past trips per route and day, with ``actual`` and ``last_week``."""
    demand = (
        filter_known_trips(distinct_tickets(tickets, SOLD))
        .groupBy(*ROUTE_KEY, "trip_date")
        .count()
    )
    demand = materialize(demand).rows
    forecasts = (
        _weekday_forecasts(demand, days)
        .withColumn("trip_date", days.each_day())
        .filter("weekday(trip_date) = weekday")
    )
    weekly_lag_expr = "stack(2, trip_date, count, 0L, trip_date + 7, 0L, count)"
    actuals = (
        demand.selectExpr(*ROUTE_KEY, f"{weekly_lag_expr} AS (day, now, earlier)")
        .filter(days.holds(F.col("day")))
        .groupBy(*ROUTE_KEY, F.expr("day AS trip_date"))
        .agg(F.expr("sum(now) AS actual"), F.expr("sum(earlier) AS last_week"))
    )
    comparison = forecasts.join(actuals, [*ROUTE_KEY, "trip_date"], "left").fillna(0)
    return comparison.select(*ROUTE_KEY, "trip_date", "forecast", "actual", "last_week")


def _weekday_forecasts(demand: DataFrame, days: DayRange) -> DataFrame:
    history = (
        demand.withColumn("age", F.datediff(F.lit(days.first), "trip_date"))
        .withColumn("weekday", F.weekday("trip_date"))
        .filter("age > 0")
    )
    short_term_sum = f"sum(count * pow(0.5, age / {_SHARE_HALF_LIFE}))"
    long_term_sum = f"sum(count * pow(0.5, age / {_PATTERN_HALF_LIFE}))"
    network_stats = (
        history.groupBy("weekday", "age")
        .agg(F.expr("sum(count) AS count"))
        .groupBy("weekday")
        .agg(
            F.expr(f"{short_term_sum} AS network_recent"),
            F.expr(f"{long_term_sum} AS network_lasting"),
            F.expr(f"median(if(age <= {7 * _USUAL_WEEKS}, count, NULL)) AS usual"),
        )
    )
    route_stats = (
        history.selectExpr(
            *ROUTE_KEY,
            "age",
            "count",
            "weekday AS sold_on",
            "explode(sequence(0, 6)) weekday",
        )
        .withColumn("count", F.expr("if(sold_on = weekday, count, 0)"))
        .groupBy(*ROUTE_KEY, "weekday")
        .agg(
            F.expr(f"{short_term_sum} AS recent"), F.expr(f"{long_term_sum} AS lasting")
        )
    )
    # Each window partition has exactly seven rows, one per weekday.
    window = Window.partitionBy(*ROUTE_KEY)

    def route_share(col_name: str) -> Column:
        return F.try_divide(
            F.sum(col_name).over(window), F.sum(f"network_{col_name}").over(window)
        )

    expected = route_share("lasting") * F.col("network_lasting")
    weekday_factor = (F.col("lasting") + _PRIOR_TICKETS) / (expected + _PRIOR_TICKETS)
    forecast = F.col("usual") * route_share("recent") * weekday_factor
    return skew_join(route_stats, network_stats, ["weekday"], "left").withColumn(
        "forecast", forecast
    )
