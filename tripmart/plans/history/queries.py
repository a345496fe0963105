"""Entry points for table maintenance jobs that read from a data directory.

Each job writes to ``warehouse``, or to a new trial warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import DayRange
from tripmart.operators.columns import non_finite_to_null
from tripmart.plans.history import flatten, merge, repair
from tripmart.sources.tables import read_table
from tripmart.sources.warehouse import Warehouse


def ticket_history_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert all fetched tickets into the ticket table and return the result."""
    existing = read_table(spark, data_dir, "rota")
    ticket_log = read_table(spark, data_dir, "ticket_responses")
    return merge.merge_tickets(
        existing, ticket_log, warehouse or Warehouse.for_trial(spark)
    )


def departure_history_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert all fetched departures into the departure table and return the result."""
    existing = read_table(spark, data_dir, "disponibilidade_rota")
    lookup_log = read_table(spark, data_dir, "availability_responses")
    return merge.merge_departures(
        existing, lookup_log, warehouse or Warehouse.for_trial(spark)
    )


def ticket_history_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the stored tickets and remove text artefacts."""
    tickets = read_table(spark, data_dir, "rota")
    return repair.rewrite_tickets(tickets, warehouse or Warehouse.for_trial(spark))


def ticket_records_flatten(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Flatten the ticket response log into a table of records."""
    ticket_log = read_table(spark, data_dir, "ticket_responses")
    return flatten.flatten_log(
        ticket_log, warehouse or Warehouse.for_trial(spark), days
    )


def departures_finite_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored departures with infinite or NaN prices and distances set to null."""
    return non_finite_to_null(
        read_table(spark, data_dir, "disponibilidade_rota"), "values_replaced"
    )
