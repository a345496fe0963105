"""Coverage audits for data that the loads never requested or never stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import DayRange, parse_date_param
from tripmart.functions.json_records import record_count
from tripmart.operators.joins import flag_matches
from tripmart.plans.history.repair import placeholders_to_null
from tripmart.plans.ingest.requests import known_services, route_lookups, sold_routes
from tripmart.schemas import LOOKUP_KEY, ROUTE_KEY


def service_catalog(
    departures: DataFrame, run_date: date | str, stale_after_days: int = 14
) -> DataFrame:
    """List each service with its requested carrier, carrier count, active dates and stale flag."""
    activity = departures.groupBy("servico").agg(
        F.expr("count(DISTINCT empresaid) AS carriers"),
        F.expr("min(datacorrida) AS first_day"),
        F.expr("max(datacorrida) AS last_day"),
        F.expr("count(DISTINCT datacorrida) AS days_run"),
    )
    idle_days = F.datediff(F.lit(parse_date_param(run_date)), "last_day")
    return (
        known_services(departures)
        .withColumnRenamed("empresa_id", "empresaid")
        .join(activity, "servico")
        .withColumn("is_stale", F.coalesce(idle_days > stale_after_days, F.lit(True)))
    )


def ticket_gaps(
    departures: DataFrame, tickets: DataFrame, last_day: date | str
) -> DataFrame:
    """Find each service's runs of consecutive trips with no stored tickets, up to ``last_day``."""
    is_due = F.isnotnull("servico") & (
        F.col("datacorrida") <= parse_date_param(last_day)
    )
    scheduled = (
        departures.filter(is_due).select("servico", "datacorrida", "saida").distinct()
    )
    ticketed = tickets.selectExpr("servico", "datahoraviagem AS saida").dropna()
    trips = (
        flag_matches(scheduled, ticketed, ["servico", "saida"], "covered")
        .groupBy("servico", "datacorrida")
        .agg(F.expr("max(covered) AS covered"))
    )
    # With one row per service and day, each window partition is bounded by the number of days.
    running_covered_count = F.count_if("covered").over(
        Window.partitionBy("servico").orderBy("datacorrida")
    )
    return (
        trips.withColumn("gap", running_covered_count)
        .filter("NOT covered")
        .groupBy("servico", "gap")
        .agg(
            F.expr("min(datacorrida) AS first_day"),
            F.expr("max(datacorrida) AS last_day"),
            F.expr("count(*) AS trips"),
        )
        .drop("gap")
    )


def lookup_coverage(
    tickets: DataFrame, lookup_log: DataFrame, days: DayRange
) -> DataFrame:
    """Report the daily lookup status and response and record counts for every route ever sold."""
    expected_lookups = route_lookups(
        sold_routes(placeholders_to_null(tickets.select(*ROUTE_KEY))), days
    )
    response_counts = (
        lookup_log.filter(days.holds(F.col("dia")))
        .select(
            *LOOKUP_KEY, "response_id", record_count(F.col("body")).alias("records")
        )
        .distinct()
        .groupBy(*LOOKUP_KEY)
        .agg(F.expr("count(*) AS responses"), F.expr("sum(records) AS records"))
    )
    status = F.expr(
        "CASE WHEN responses = 0 THEN 'not_asked' WHEN records = 0 THEN 'nothing_found' "
        "ELSE 'offered' END"
    )
    return (
        expected_lookups.join(response_counts, list(LOOKUP_KEY), "left")
        .fillna(0)
        .withColumn("verdict", status)
    )
