"""Ingestion jobs that read a directory of tables and replay its response logs.

Each job writes to ``warehouse``, or to a new trial warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import DayRange, parse_date_param
from tripmart.operators.columns import union_all
from tripmart.plans import defaults
from tripmart.plans.ingest import requests
from tripmart.plans.ingest.answers import LOOKUP_LOG, TICKET_LOG, LoggedAnswers
from tripmart.plans.ingest.live import LiveAnswers, Recording
from tripmart.plans.ingest.retries import request_outcomes, recovered_responses
from tripmart.plans.ingest.stages import DEPARTURE_TABLE, TICKET_TABLE, retry_outcomes
from tripmart.sources.api import ApiClient, CallPolicy
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import ParquetTables, read_table, read_tables
from tripmart.sources.warehouse import Warehouse

RETRY_REJECTS = "ticket_requests_to_repeat"
_CALL_LOG_COLUMNS = (
    """interface operadora empresa_id servico origem destino dia attempt url
    request_body fetched_at status_code error elapsed_ms body""".split()
)


def live_api_fetch(
    spark: SparkSession,
    data_dir: str,
    run_date: str = defaults.RUN_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Simulate a run date's API calls using recorded responses, and return the attempts."""
    departures, hosts, interfaces = read_tables(
        spark, data_dir, DEPARTURE_TABLE, "carrier_hosts", "operator_interfaces"
    )
    recording = Recording(
        *read_tables(spark, data_dir, TICKET_LOG, LOOKUP_LOG),
        parse_date_param(run_date),
    )
    client = ApiClient(credentials=lambda operator: {}, sleep=lambda seconds: None)
    warehouse = warehouse or Warehouse.for_trial(spark)
    tickets, lookups = LiveAnswers(
        client, hosts, interfaces, warehouse, recording
    ).fetch(
        departures,
        DayRange.day_before(run_date),
        DayRange.day_after(run_date),
        "rehearsal",
    )
    tickets = tickets.selectExpr("*", "'tickets' AS interface", "trip_date AS dia")
    lookups = lookups.selectExpr("*", "'departures' AS interface")
    return union_all([tickets, lookups]).select(*_CALL_LOG_COLUMNS)


def ticket_request_plan(
    spark: SparkSession, data_dir: str, days: DayRange = defaults.TRIP_DAYS
) -> DataFrame:
    """Return the ticket API calls planned for ``days``, with their URLs and request bodies."""
    services = requests.known_services(read_table(spark, data_dir, DEPARTURE_TABLE))
    hosts = read_table(spark, data_dir, "carrier_hosts")
    return requests.ticket_calls(
        requests.ticket_requests(services, days), hosts
    ).selectExpr(
        "servico",
        "trip_date",
        "empresa_id AS empresaid",
        "operadora",
        "url",
        "request_body",
    )


def ticket_fetch_retries(
    spark: SparkSession,
    data_dir: str,
    policy: CallPolicy = CallPolicy(attempts=3),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each logged request's outcome after retries, and store failures for reprocessing."""
    outcomes = materialize(
        request_outcomes(read_table(spark, data_dir, TICKET_LOG), policy)
    ).rows
    rejects_table = (warehouse or Warehouse.for_trial(spark)).table(RETRY_REJECTS)
    rejects_table.replace(outcomes.filter("outcome <> 'ok'"))
    return outcomes


def backfill_request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand backfill requests to one row per day, with dates formatted as strings for the API."""
    days = requests.requested_days(read_table(spark, data_dir, "backfill_requests"))
    return days.selectExpr(
        "request_id",
        "CAST(trip_date AS string) AS dia",
        "source",
        "empresa_id",
        "servico",
    )


def departures_on_trip_date(
    spark: SparkSession,
    data_dir: str,
    trip_date: str | None = defaults.STORED_TRIP_DATE,
) -> DataFrame | None:
    """Read departures, filtered by ``trip_date`` if set. Return None if the table is missing."""
    return ParquetTables(spark, data_dir).read_trip_date(DEPARTURE_TABLE, trip_date)
