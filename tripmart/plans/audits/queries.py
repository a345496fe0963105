"""Entry points that run the data quality reports against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import DayRange
from tripmart.plans import defaults
from tripmart.plans.audits import coverage, lookup_answers, mart_inputs
from tripmart.sources.tables import read_table, read_tables
from tripmart.sources.warehouse import Warehouse


def availability_response_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each departure response and report the reason for any failure."""
    lookup_log = read_table(spark, data_dir, "availability_responses")
    return lookup_answers.validate_lookups(
        lookup_log, warehouse or Warehouse.for_trial(spark)
    )


def availability_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five departure records from each day's lookups."""
    return lookup_answers.preview_lookups(
        read_table(spark, data_dir, "availability_responses")
    )


def service_catalog(
    spark: SparkSession, data_dir: str, run_date: str = defaults.RUN_DATE
) -> DataFrame:
    """List known services, flagging stale ones and service numbers shared between carriers."""
    return coverage.service_catalog(
        read_table(spark, data_dir, "disponibilidade_rota"), run_date
    )


def ticket_coverage_gaps(
    spark: SparkSession, data_dir: str, last_day: str = defaults.LAST_STORED_TRIP_DATE
) -> DataFrame:
    """Return the date ranges to backfill, where scheduled trips have no stored tickets."""
    departures, tickets = read_tables(spark, data_dir, "disponibilidade_rota", "rota")
    return coverage.ticket_gaps(departures, tickets, last_day)


def route_lookup_coverage(
    spark: SparkSession, data_dir: str, days: DayRange = defaults.COMING_DAYS
) -> DataFrame:
    """Report which departure lookups for upcoming days are missing or returned no records."""
    tickets, lookup_log = read_tables(spark, data_dir, "rota", "availability_responses")
    return coverage.lookup_coverage(tickets, lookup_log, days)


def dispute_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report notifications dropped by the anti-fraud mart join and the seat fan-out of the rest."""
    return mart_inputs.reconcile_join(
        *read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    )


def mart_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the sold seats table."""
    return mart_inputs.profile_columns(read_table(spark, data_dir, "tickets_all"))
