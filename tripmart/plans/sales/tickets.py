"""Ticket filters and column expressions shared by the sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_minute
from tripmart.functions.numbers import parse_money
from tripmart.plans.history.repair import placeholders_to_null
from tripmart.schemas import ROUTE_KEY

# Ticket status codes: V is a sale, T a sale in exchange for another, and C a cancellation.
SOLD = "status IN ('V', 'T')"
CANCELLED = "status = 'C'"
SOLD_OR_CANCELLED = f"({SOLD} OR {CANCELLED})"


def distinct_tickets(tickets_df: DataFrame, condition: str) -> DataFrame:
    """Replace placeholders with nulls, filter by a SQL condition and drop exact duplicates."""
    return placeholders_to_null(tickets_df).filter(condition).distinct()


def filter_known_trips(tickets_df: DataFrame) -> DataFrame:
    """Keep tickets with a route and a valid departure time; add ``leaves_at`` and ``trip_date``."""
    parsed_df = tickets_df.withColumn(
        "leaves_at", parse_minute(F.col("datahoraviagem"))
    )
    valid_df = parsed_df.dropna(subset=[*ROUTE_KEY, "leaves_at"])
    return valid_df.withColumn("trip_date", F.to_date("leaves_at"))


def fare() -> Column:
    """Return the fare as a decimal, or null if it is missing or unparseable."""
    return parse_money(F.col("tarifa"))


def original_id() -> Column:
    """Return the cancelled or exchanged transaction's ID, stripping the legacy loader's ``.0``."""
    return F.regexp_replace("transacaoidoriginal", r"\.0\z", "")
