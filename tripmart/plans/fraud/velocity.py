"""Point-in-time card and customer features for each order, as of payment time.

Each order is expanded into a few events keyed by card or customer, and its features are the running
aggregates at its ``asks`` event. This avoids a self-join on orders, and a skewed key, such as a
reseller with millions of orders, is split like any other large group. ``turn`` breaks ties between
events with the same timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import SECOND, micros_between, floor_to_units
from tripmart.operators.columns import union_all
from tripmart.operators.running import Measure, before, with_running_aggregates
from tripmart.plans.disputes.orders import aggregate_orders, with_disputes
from tripmart.schemas import CARD_KEY
from tripmart.sources.scratch import cached

_LOOKBACK_HOURS = {"orders_1h": 1, "orders_24h": 24, "orders_7d": 168}
_EVENT_ORDER = ["time", "turn", "ord_id"]


def card_velocity(seats: DataFrame) -> DataFrame:
    """Count the card's recent orders (current included) and accounts to date, per card order."""
    card_orders = aggregate_orders(seats, *CARD_KEY, "pay_created_at", "cus_id")
    expiry_sql = ", ".join(
        f"'leaves_{name}', pay_created_at + INTERVAL {hours} HOURS"
        for name, hours in _LOOKBACK_HOURS.items()
    )
    rolling_counts = {
        name: before(
            F.sum,
            F.expr(f"CASE event WHEN 'paid' THEN 1 WHEN 'leaves_{name}' THEN -1 END"),
        )
        for name in _LOOKBACK_HOURS
    }
    with cached(
        card_orders.dropna(subset=[*CARD_KEY, "pay_created_at"])
    ) as paid_orders:
        order_events = paid_orders.selectExpr(
            *CARD_KEY,
            "ord_id",
            f"stack({len(rolling_counts) + 2}, 'asks', pay_created_at, 'paid', pay_created_at, {expiry_sql})"
            " AS (event, time)",
        )
        new_account_events = (
            paid_orders.filter("cus_id IS NOT NULL")
            .groupBy(*CARD_KEY, "cus_id")
            .agg(F.expr("min(pay_created_at) AS time"), F.expr("min(ord_id) AS ord_id"))
            .selectExpr(*CARD_KEY, "ord_id", "'new_account' AS event", "time")
        )
        events = union_all([order_events, new_account_events])
        events = events.withColumn("turn", F.expr("event = 'asks'"))
        totals = with_running_aggregates(
            events,
            CARD_KEY,
            _EVENT_ORDER,
            **rolling_counts,
            accounts_so_far=_count_prior_events("new_account"),
        )
    return totals.filter("event = 'asks'").select(
        "ord_id", *rolling_counts, "accounts_so_far"
    )


def customer_history(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Summarize the customer's strictly earlier orders and known disputes as of each order."""
    customer_orders = aggregate_orders(
        seats, "cus_id", "pay_created_at", "cus_created_at"
    )
    paid_orders = with_disputes(
        customer_orders.dropna(subset=["cus_id", "pay_created_at"]), webhooks
    )
    # A dispute takes effect the day after it is received, and never before its order's payment.
    events = (
        paid_orders.withColumn(
            "known_at", F.expr("CAST(first_received + 1 AS timestamp_ntz)")
        )
        .selectExpr(
            "cus_id",
            "ord_id",
            "known_at",
            "datediff(to_date(pay_created_at), to_date(cus_created_at)) AS account_age_days",
            """stack(3,
                'asks', pay_created_at, 1,
                'paid', pay_created_at, 2,
                'disputed', greatest(known_at, pay_created_at), if(known_at > pay_created_at, 0, 2)
            ) AS (event, time, turn)""",
        )
        .filter("event <> 'disputed' OR known_at IS NOT NULL")
        .drop("known_at")
    )
    totals = with_running_aggregates(
        events,
        ["cus_id"],
        _EVENT_ORDER,
        prior_orders=_count_prior_events("paid"),
        prior_disputed_orders=_count_prior_events("disputed"),
        previous=before(F.max, F.expr("if(event = 'paid', time, NULL)")),
    )
    elapsed_seconds = floor_to_units(
        micros_between(F.col("previous"), F.col("time")), SECOND
    )
    return totals.filter("event = 'asks'").select(
        "ord_id",
        "cus_id",
        "prior_orders",
        elapsed_seconds.alias("seconds_since_previous"),
        "prior_disputed_orders",
        "account_age_days",
    )


def _count_prior_events(event_type: str) -> Measure:
    return before(F.sum, F.expr(f"if(event = '{event_type}', 1, 0)"))
