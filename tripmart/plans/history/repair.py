"""Repair data quality issues that earlier loads left in the ticket table.

The legacy loader wrote nulls as strings and integers as floats, and reruns appended duplicate rows
for the same day.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import RowCountError
from tripmart.functions.dates import parse_minute
from tripmart.plans.ingest.stages import TICKET_TABLE
from tripmart.schemas import TICKET_NON_KEY_COLUMNS, TICKET_KEY, TICKETS
from tripmart.session import run_concurrently
from tripmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPAIRED_TABLE = "rota_repaired"
# Strings that the legacy loader wrote in place of null.
_PLACEHOLDERS = "'nan', 'None'"
_FLOAT_SPELLED_IDS = ("transacaoidoriginal", "estacaoid")


def placeholders_to_null(tickets: DataFrame) -> DataFrame:
    """Replace missing-value placeholders with null in all string columns."""
    # DataFrame.replace generates so much code for 32 columns that the JVM stops compiling it.
    select_exprs = [
        (
            f"if({name} IN ({_PLACEHOLDERS}), NULL, {name}) AS {name}"
            if dtype == "string"
            else name
        )
        for name, dtype in tickets.dtypes
    ]
    return tickets.selectExpr(*select_exprs)


def repaired_tickets(tickets: DataFrame) -> DataFrame:
    """Clean and deduplicate tickets, adding ``copies`` (input rows per key) and ``trip_date``.

    When duplicates differ, keep the row that sorts first by the non-key columns, nulls last.
    """
    normalized_ids = {
        name: F.regexp_replace(name, r"\A([0-9]+)\.0\z", "$1")
        for name in _FLOAT_SPELLED_IDS
    }
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in TICKET_NON_KEY_COLUMNS)
    return (
        placeholders_to_null(tickets)
        .withColumns(normalized_ids)
        .groupBy(*TICKET_KEY)
        .agg(
            F.expr(f"min(struct({nulls_last})) AS least"), F.expr("count(*) AS copies")
        )
        .select(
            *[
                name if name in TICKET_KEY else f"least.{name}"
                for name in TICKETS.names
            ],
            "copies",
        )
        .withColumn("trip_date", F.to_date(parse_minute(F.col("datahoraviagem"))))
    )


def rewrite_tickets(tickets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage repaired tickets partitioned by trip date, and publish only if row counts reconcile.

    If the warehouse already has a ticket table, it is repaired instead of ``tickets``, and the
    repaired rows are also published as its next version.
    """
    repaired_table = warehouse.table(REPAIRED_TABLE)
    ticket_table = warehouse.table(TICKET_TABLE)
    # Optimistic locking: publishing this version fails if a load appends tickets during the repair.
    in_place = ticket_table.exists()
    next_version = ticket_table.next_number()
    tickets = ticket_table.read() if in_place else tickets
    staged, rows_read = run_concurrently(
        warehouse.spark,
        lambda: repaired_table.stage(repaired_tickets(tickets), "trip_date"),
        tickets.count,
    )
    repaired = repaired_table.read_load(staged)
    rows_kept, rows_removed = repaired.selectExpr(
        "count(*)", "coalesce(sum(copies - 1), 0)"
    ).first()
    report = {
        "rows_read": rows_read,
        "rows_kept": rows_kept,
        "rows_removed": rows_removed,
    }
    if rows_kept + rows_removed != rows_read:
        raise RowCountError(f"the repaired tickets were not published: {report}")
    repaired_table.publish(staged, replaces_table=True, report=report)
    if in_place:
        staged_tickets = ticket_table.stage(repaired.select(*TICKETS.names))
        ticket_table.publish(
            staged_tickets, number=next_version, replaces_table=True, report=report
        )
    logger.info("tickets repaired: %s", report)
    return repaired
