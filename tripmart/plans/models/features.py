"""Order-level features available at payment time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import HOUR, micros_between
from tripmart.functions.text import equals_normalized

# Raw categorical features from the shop, with unbounded cardinality.
CATEGORIES = ("sales_platform_group", "gateway_payment", "pay_payment_method")
# Flags and binned features, with at most a few dozen distinct values.
BANDS = (
    "time_of_day",
    "lead_time",
    "account_age",
    "seats",
    "installments",
    "holder_has_customer_birthdate",
    "holder_has_customer_name",
    "holder_travels",
)


def order_features(seats: DataFrame) -> DataFrame:
    """Return one row per order with ``paid_at`` and string features, using only that order's rows."""
    min_cols = [
        *CATEGORIES,
        "pay_created_at",
        "cus_created_at",
        "res_departure_at",
        "pay_installments",
    ]
    cardholder, customer, passenger = map(
        F.col, ("pay_card_holder_name", "cus_name", "seat_name")
    )
    orders = seats.groupBy("ord_id").agg(
        *[F.expr(f"min({name}) AS {name}") for name in min_cols],
        F.expr("min(seat_name) <> max(seat_name) AS several_passengers"),
        F.expr("min(res_departure_at) <> max(res_departure_at) AS several_trips"),
        F.expr(
            "max(pay_holder_birthdate = cus_birthdate) AS holder_has_customer_birthdate"
        ),
        F.max(equals_normalized(cardholder, customer)).alias(
            "holder_has_customer_name"
        ),
        F.max(equals_normalized(cardholder, passenger)).alias("holder_travels"),
    )
    paid_at = F.col("pay_created_at")
    binned = orders.withColumns(
        {
            "time_of_day": F.expr("hour(pay_created_at) div 3"),
            "lead_time": log2_bucket(
                micros_between(paid_at, F.col("res_departure_at")) / HOUR
            ),
            "account_age": log2_bucket(
                micros_between(F.col("cus_created_at"), paid_at) / HOUR
            ),
            "seats": F.expr("int(several_passengers) + 2 * int(several_trips)"),
            "installments": log2_bucket(F.col("pay_installments") + 2.0),
        }
    )
    feature_exprs = [
        f"coalesce(string({name}), 'unknown') AS {name}"
        for name in (*CATEGORIES, *BANDS)
    ]
    return binned.selectExpr("ord_id", "pay_created_at AS paid_at", *feature_exprs)


def log2_bucket(value: Column) -> Column:
    """Return the bucket index ``floor(log2(value + 1))``, or -1 for negative values."""
    return F.when(value < 0, -1).otherwise(F.floor(F.log2(value + 1)))
