"""Fuzzy-match cardholder names against customer and passenger names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import tidy_name
from tripmart.operators.joins import skew_join
from tripmart.plans.disputes.orders import aggregate_orders

# Names within this edit distance (inclusive) are treated as the same person.
MAX_NAME_EDIT_DISTANCE = 2


def holder_name_match(seats: DataFrame) -> DataFrame:
    """Compute the cardholder's edit distance to the customer and closest passenger per order."""
    normalized_names = seats.select(
        "ord_id",
        tidy_name(F.col("pay_card_holder_name")).alias("holder"),
        tidy_name(F.col("cus_name")).alias("customer"),
        tidy_name(F.col("seat_name")).alias("passenger"),
    )
    cardholders = (
        aggregate_orders(normalized_names, "holder", "customer")
        .filter("holder IS NOT NULL")
        .selectExpr(
            "ord_id", "holder", "levenshtein(holder, customer) AS customer_distance"
        )
    )
    min_distance = F.least("customer_distance", "passenger_distance")
    return (
        skew_join(
            normalized_names.select("ord_id", "passenger"), cardholders, ["ord_id"]
        )
        .groupBy("ord_id", "customer_distance")
        .agg(F.expr("min(levenshtein(holder, passenger)) AS passenger_distance"))
        .withColumn(
            "is_third_party",
            F.coalesce(min_distance > MAX_NAME_EDIT_DISTANCE, F.lit(True)),
        )
    )
