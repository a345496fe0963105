"""Flatten raw ticket responses into a record table, for reprocessing without new API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.dates import DayRange
from tripmart.plans.ingest.records import (
    IS_HTTP_OK,
    validate_ticket_responses,
    raw_ticket_records,
)
from tripmart.session import run_concurrently
from tripmart.sources.warehouse import Warehouse

RECORD_TABLE = "ticket_records"
RECORD_QUARANTINE = "ticket_records_quarantine"


def flatten_records(ticket_log: DataFrame) -> DataFrame:
    """Explode valid responses into string-typed records, which are not cleaned or deduplicated."""
    responses = ticket_log.filter(IS_HTTP_OK).dropDuplicates(["response_id"])
    raw_records = raw_ticket_records(
        responses, keep=["response_id", "trip_date", "fetched_at"]
    )
    return raw_records.select(
        "response_id", "record_pos", "trip_date", "fetched_at", *schemas.TICKETS.names
    )


def unreadable_responses(ticket_log: DataFrame) -> DataFrame:
    """Return the deduplicated HTTP 200 responses whose body is not an array of records."""
    malformed = validate_ticket_responses(ticket_log.filter(IS_HTTP_OK)).filter(
        "failure = 'unreadable'"
    )
    return malformed.select(*schemas.TICKET_RESPONSES.names).dropDuplicates(
        ["response_id"]
    )


def flatten_log(
    ticket_log: DataFrame, warehouse: Warehouse, days: DayRange | None = None
) -> DataFrame:
    """Write the record and quarantine tables by trip date, overwriting only ``days`` if given."""
    if days:
        ticket_log = ticket_log.filter(days.holds(F.col("trip_date")))

    def write_table(table_name: str, df: DataFrame) -> None:
        if days:
            warehouse.table(table_name).replace_days(df, "trip_date", list(days))
        else:
            warehouse.table(table_name).replace(df, "trip_date")

    run_concurrently(
        warehouse.spark,
        lambda: write_table(RECORD_TABLE, flatten_records(ticket_log)),
        lambda: write_table(RECORD_QUARANTINE, unreadable_responses(ticket_log)),
    )
    return warehouse.read(RECORD_TABLE)
