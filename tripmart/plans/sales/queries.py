"""Sales report entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.sales import fact, revenue, seats, transactions
from tripmart.sources.tables import read_table, read_tables
from tripmart.sources.warehouse import Warehouse

PASSENGER_SKETCHES = "route_passenger_sketches"


def ticket_sales_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the typed sales fact table and return it."""
    tickets_df, departures_df = read_tables(
        spark, data_dir, "rota", "disponibilidade_rota"
    )
    return fact.publish_sales(
        tickets_df, departures_df, warehouse or Warehouse.for_trial(spark)
    )


def route_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets sold, cancellations and net fare by route and trip date."""
    return revenue.daily_revenue(read_table(spark, data_dir, "rota"))


def agency_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each carrier's sales agencies by fare revenue."""
    return revenue.agency_ranking(read_table(spark, data_dir, "rota"))


def route_booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking lead time distribution by route and weekday of travel."""
    return revenue.booking_curve(read_table(spark, data_dir, "rota"))


def departure_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of net tickets sold to seat capacity for each departure."""
    return seats.load_factor(
        *read_tables(spark, data_dir, "rota", "disponibilidade_rota")
    )


def seat_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seats with more than one active ticket."""
    return seats.find_double_booked_seats(read_table(spark, data_dir, "rota"))


def approx_route_passengers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write passenger sketches per route and week, and return approximate distinct counts."""
    table = (warehouse or Warehouse.for_trial(spark)).table(PASSENGER_SKETCHES)
    table.replace(seats.passenger_sketches(read_table(spark, data_dir, "rota")))
    return seats.passenger_estimates(table.read())


def ticket_cancellation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its original sale and flag refund discrepancies."""
    return transactions.match_cancellations(read_table(spark, data_dir, "rota"))


def ticket_exchange_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root transaction of each chain of exchanges and cancellations."""
    return transactions.exchange_chains(read_table(spark, data_dir, "rota"))
