"""Aggregate seats and dispute webhooks to order grain to avoid counting an order once per seat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import flag_matches


def aggregate_orders(seats: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``ord_id``, taking each column's minimum as values can differ by seat."""
    return seats.groupBy("ord_id").agg(
        *[F.expr(f"min({name}) AS {name}") for name in columns]
    )


def disputed_orders(webhooks: DataFrame) -> DataFrame:
    """Return one row per disputed ``ord_id``, with ``first_received`` and ``charged_back``."""
    return (
        webhooks.filter("order_id IS NOT NULL")
        .groupBy(F.expr("order_id AS ord_id"))
        .agg(
            F.expr("min(received_date) AS first_received"),
            F.expr("max(kind <=> 'chargeback') AS charged_back"),
        )
    )


def with_disputes(orders: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Add ``was_disputed``, ``charged_back`` and ``first_received`` to an order-grain DataFrame.

    Both sides are already grouped by the join key, so the join has no extra shuffle and no skew.
    """
    disputed = disputed_orders(webhooks).withColumn("was_disputed", F.lit(True))
    return orders.join(disputed, "ord_id", "left").fillna(
        False, ["was_disputed", "charged_back"]
    )


def flag_disputed(
    df: DataFrame, webhooks: DataFrame, flag_col: str = "was_disputed"
) -> DataFrame:
    """Flag rows whose order appears in ``webhooks``. ``df`` may have multiple rows per order."""
    return flag_matches(
        df, webhooks.selectExpr("order_id AS ord_id").dropna(), ["ord_id"], flag_col
    )
