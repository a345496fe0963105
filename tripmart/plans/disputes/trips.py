"""Route- and trip-level dispute reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import HOUR, micros_between, start_of_day, floor_to_units
from tripmart.operators.dedup import top_n_per_key, keep_first
from tripmart.operators.joins import skew_join
from tripmart.operators.selective import key_list, rows_listed
from tripmart.plans.disputes.orders import disputed_orders
from tripmart.plans.disputes.state import latest_notifications
from tripmart.plans.mart.rows import route_label


def top_routes(seats: DataFrame, webhooks: DataFrame, n: int = 5) -> DataFrame:
    """Return each operator's top routes by disputed amount, attributed to an order's first leg."""
    route_cols = ["ope_name", "ori_name", "des_name"]
    disputed_seats = rows_listed(seats, "ord_id", key_list(webhooks, "order_id"))
    legs = disputed_seats.dropna(subset=route_cols).select(
        "ord_id", "res_departure_at", *route_cols
    )
    first_leg = keep_first(
        legs, ["ord_id"], [F.asc_nulls_last("res_departure_at"), *route_cols]
    )
    order_totals = (
        latest_notifications(webhooks)
        .groupBy(F.expr("order_id AS ord_id"))
        .agg(F.expr("count(*) AS disputes"), F.expr("sum(amount) AS amount"))
    )
    route_totals = (
        first_leg.join(order_totals, "ord_id")
        .groupBy("ope_name", route_label().alias("rota"))
        .agg(
            F.expr("sum(disputes) AS disputes"),
            F.expr("CAST(coalesce(sum(amount), 0) AS decimal(28,2)) AS amount"),
        )
    )
    ranked = top_n_per_key(
        route_totals, ["ope_name"], [F.desc("amount"), "rota"], n, "route_rank"
    )
    return ranked.select("ope_name", "route_rank", "rota", "disputes", "amount")


def trips_not_travelled(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Return trips departing after the start of the day their order's first dispute arrived."""
    legs = seats.select(
        "ord_id", "res_departure_at", route_label().alias("rota"), "seat_name"
    )
    received = F.col("first_received")
    departure = F.col("res_departure_at")
    return (
        skew_join(legs, disputed_orders(webhooks), ["ord_id"])
        .filter(departure > start_of_day(received))
        .groupBy("ord_id", "res_departure_at", "rota", "first_received")
        .agg(F.expr("count(DISTINCT seat_name) AS passengers"))
        .withColumn(
            "hours_of_notice", floor_to_units(micros_between(received, departure), HOUR)
        )
    )
