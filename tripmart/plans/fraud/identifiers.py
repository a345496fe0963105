"""Identifiers that link orders and accounts: cards, email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import blank_to_null
from tripmart.operators.joins import skew_join
from tripmart.plans.disputes.orders import (
    disputed_orders,
    aggregate_orders,
    with_disputes,
)
from tripmart.sources.scratch import materialize

IDENTIFIER = ("identifier_type", "identifier")


def extract_identifiers(seats: DataFrame, id_col: str) -> DataFrame:
    """Unpivot each seat's identifiers by ``id_col``, dropping nulls but keeping duplicates."""
    # Prefix the BIN's length so that different BIN and last-four pairs cannot collide.
    card = F.expr(
        "concat(pay_holder_birthdate, ' ', length(pay_bin), ' ', pay_bin, pay_last_4)"
    )
    seat_identifiers = seats.select(
        id_col,
        card.alias("card"),
        F.lower(blank_to_null(F.col("cus_email"))).alias("email"),
        blank_to_null(F.col("pay_holder_phone")).alias("phone"),
    )
    return seat_identifiers.unpivot(
        id_col, ["card", "email", "phone"], *IDENTIFIER
    ).dropna()


def blocklist_hits(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Return orders paid with an identifier blocklisted by a chargeback on an earlier day."""
    chargebacks = disputed_orders(
        webhooks.filter("kind = 'chargeback' AND received_date IS NOT NULL")
    )
    blocklist = (
        extract_identifiers(skew_join(seats, chargebacks, ["ord_id"]), "first_received")
        .groupBy(*IDENTIFIER)
        .agg(F.expr("min(first_received) AS blocked_since"))
    )
    matches = (
        skew_join(
            extract_identifiers(seats, "ord_id"),
            materialize(blocklist).rows,
            IDENTIFIER,
        )
        .groupBy("ord_id", "identifier_type")
        .agg(F.expr("min(blocked_since) AS blocked_since"))
    )
    return (
        matches.join(
            with_disputes(aggregate_orders(seats, "pay_created_at"), webhooks), "ord_id"
        )
        .filter("to_date(pay_created_at) > blocked_since")
        .select("ord_id", "identifier_type", "blocked_since", "was_disputed")
    )
