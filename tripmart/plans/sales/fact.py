"""Build the typed ticket sales fact table for analysts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import RowCountError
from tripmart.functions.dates import parse_minute_multi_format
from tripmart.functions.numbers import finite_or_null, parse_money
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import skew_join
from tripmart.plans.history.repair import repaired_tickets
from tripmart.session import run_concurrently
from tripmart.sources.scratch import materialize, temporary_scratch
from tripmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SALES_TABLE = "ticket_sales"
UNREADABLE_VALUES = "ticket_sales_unreadable"

_PASSTHROUGH_COLUMNS = (
    "transacaoid empresa servico origem destino status poltrona agenciaid".split()
)
_TIMESTAMP_COLUMNS = {"datahoravenda": "sold_at", "datahoraviagem": "departs_at"}
_AMOUNT_COLUMNS = ("tarifa", "precobase", "pedagio", "taxaembarque", "outros")
_TRIP_KEYS = ("servico", "origem", "destino", "departs_at")
_DEPARTURE_COLUMNS = ("empresaid", "classe", "km")


def publish_sales(
    stored_tickets: DataFrame, departures: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the sales table and the table of values that failed to parse.

    Nothing is published unless the sales row count matches the repaired ticket count.
    """
    sales_table = warehouse.table(SALES_TABLE)
    errors_table = warehouse.table(UNREADABLE_VALUES)
    with temporary_scratch(warehouse.spark):
        tickets = materialize(
            repaired_tickets(stored_tickets).select(
                *_PASSTHROUGH_COLUMNS, *_TIMESTAMP_COLUMNS, *_AMOUNT_COLUMNS
            )
        )
        staged_sales, staged_errors = run_concurrently(
            warehouse.spark,
            lambda: sales_table.stage(typed_sales(tickets.rows, departures)),
            lambda: errors_table.stage(unreadable_values(tickets.rows)),
        )
    if staged_sales.row_count != tickets.row_count:
        raise RowCountError(
            f"{tickets.row_count} tickets gave {staged_sales.row_count} sales"
        )
    errors_table.publish(staged_errors, replaces_table=True)
    sales_table.publish(
        staged_sales,
        replaces_table=True,
        report={"values_unreadable": staged_errors.row_count},
    )
    logger.info(
        "%d sales published, %d values unreadable",
        staged_sales.row_count,
        staged_errors.row_count,
    )
    return sales_table.read()


def typed_sales(tickets: DataFrame, departures: DataFrame) -> DataFrame:
    """Parse ticket timestamps and amounts, and join the departure's carrier, class and distance."""
    parsed = tickets.withColumns(_typed_fields()).withColumnsRenamed(_TIMESTAMP_COLUMNS)
    return skew_join(
        parsed, _one_departure_per_trip(departures), _TRIP_KEYS, "left"
    ).selectExpr(
        *_PASSTHROUGH_COLUMNS,
        *_TIMESTAMP_COLUMNS.values(),
        *_AMOUNT_COLUMNS,
        "coalesce(has_departure, false) AS has_departure",
        *_DEPARTURE_COLUMNS,
    )


def unreadable_values(tickets: DataFrame) -> DataFrame:
    """Return ``(transacaoid, field, value)`` for each non-null, unparseable timestamp or amount."""
    error_structs = [
        F.struct(
            F.lit(name).alias("field"),
            F.when(F.isnull(parsed), F.col(name)).alias("value"),
        )
        for name, parsed in _typed_fields().items()
    ]
    return tickets.select("transacaoid", F.inline(F.array(*error_structs))).filter(
        "value IS NOT NULL"
    )


def _typed_fields() -> dict[str, Column]:
    timestamps = {
        name: parse_minute_multi_format(F.col(name)) for name in _TIMESTAMP_COLUMNS
    }
    return timestamps | {
        name: parse_money(F.translate(name, ",", ".")) for name in _AMOUNT_COLUMNS
    }


def _one_departure_per_trip(departures: DataFrame) -> DataFrame:
    trips = departures.select(
        "servico",
        F.col("grupoorigemid").cast("string").alias("origem"),
        F.col("grupodestinoid").cast("string").alias("destino"),
        parse_minute_multi_format(F.col("saida")).alias("departs_at"),
        F.lit(True).alias("has_departure"),
        "empresaid",
        "classe",
        F.when(finite_or_null(F.col("km")) > 0, F.col("km")).alias("km"),
    )
    sort_order = list(map(F.asc_nulls_last, _DEPARTURE_COLUMNS))
    return keep_first(trips.dropna(subset=list(_TRIP_KEYS)), _TRIP_KEYS, sort_order)
