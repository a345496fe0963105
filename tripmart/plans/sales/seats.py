"""Load factor, double booking and distinct passenger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import union_all
from tripmart.operators.joins import skew_join
from tripmart.plans.history.repair import placeholders_to_null
from tripmart.plans.sales import tickets
from tripmart.plans.sales.tickets import SOLD, SOLD_OR_CANCELLED
from tripmart.schemas import ROUTE_KEY

_DEPARTURE_KEYS = ["servico", "origem", "destino", "saida"]
# Tickets for the same seat and origin conflict regardless of destination.
_SEAT_KEYS = ["empresa", "servico", "origem", "datahoraviagem", "poltrona"]
# A sketch keeps at most 2**13 hashes (64 KB): exact up to that limit, within about 1% above it.
_SKETCH_LOG_ENTRIES = 13


def load_factor(tickets_df: DataFrame, departures_df: DataFrame) -> DataFrame:
    """Compute the ratio of net tickets to seat capacity for every departure in either table."""
    offered_df = departures_df.selectExpr(
        "servico",
        "string(grupoorigemid) AS origem",
        "string(grupodestinoid) AS destino",
        "saida",
        "'offers' AS found_in",
        "if(poltronastotal > 0, poltronastotal, NULL) AS seats",
        "if(poltronaslivres >= 0, poltronaslivres, NULL) AS free_seats",
        "0 AS change",
    )
    booked_df = tickets.distinct_tickets(tickets_df, SOLD_OR_CANCELLED).selectExpr(
        "servico",
        *ROUTE_KEY,
        "datahoraviagem AS saida",
        "'tickets' AS found_in",
        f"if({SOLD}, 1, -1) AS change",
    )
    # A union followed by groupBy acts as a full outer join that pre-aggregates both sides.
    return (
        union_all([offered_df, booked_df])
        .dropna(subset=_DEPARTURE_KEYS)
        .groupBy(*_DEPARTURE_KEYS)
        .agg(
            F.expr("""CASE WHEN every(found_in = 'offers') THEN 'offers'
                        WHEN every(found_in = 'tickets') THEN 'tickets'
                        ELSE 'both' END AS found_in"""),
            F.expr("max(seats) AS seats"),
            F.expr("min(free_seats) AS free_seats"),
            F.expr("sum(change) AS net_tickets"),
        )
        .withColumn("load_factor", F.expr("net_tickets / seats"))
    )


def find_double_booked_seats(tickets_df: DataFrame) -> DataFrame:
    """Find seats with multiple tickets that have not been cancelled or exchanged."""
    cleaned_df = placeholders_to_null(tickets_df)
    reversed_df = (
        cleaned_df.select(tickets.original_id().alias("transacaoid"))
        .dropna()
        .distinct()
    )
    sold_df = (
        cleaned_df.filter(SOLD).select(*_SEAT_KEYS, "transacaoid").dropna().distinct()
    )
    return (
        skew_join(sold_df, reversed_df, ["transacaoid"], "left_anti")
        .groupBy(*_SEAT_KEYS)
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr("min(transacaoid) AS first_transacaoid"),
            F.expr("max(transacaoid) AS last_transacaoid"),
        )
        .filter("tickets > 1")
    )


def passenger_sketches(tickets_df: DataFrame) -> DataFrame:
    """Build a ``sketch`` of distinct passengers for each route and week.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect them.
    """
    identified_df = placeholders_to_null(tickets_df).filter(
        "documentopassageiro IS NOT NULL"
    )
    # Hash first, because the sketch would otherwise ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("documentopassageiro"), _SKETCH_LOG_ENTRIES)
    return (
        tickets.filter_known_trips(identified_df)
        .groupBy(*ROUTE_KEY, F.expr("trunc(trip_date, 'week') AS week_start"))
        .agg(sketch.alias("sketch"))
    )


def passenger_estimates(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct passengers per route and week, plus route totals with a null week."""
    all_weeks_df = sketches_df.groupBy(*ROUTE_KEY).agg(
        F.theta_union_agg("sketch", _SKETCH_LOG_ENTRIES).alias("sketch")
    )
    estimate = F.theta_sketch_estimate("sketch").alias("passengers")
    return union_all([sketches_df, all_weeks_df]).select(
        *ROUTE_KEY, "week_start", estimate
    )
