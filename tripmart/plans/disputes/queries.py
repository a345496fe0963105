"""Entry points that build the dispute tables and reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import DayRange
from tripmart.plans import defaults
from tripmart.plans.disputes import rates, state, trips
from tripmart.sources.tables import read_table, read_tables
from tripmart.sources.warehouse import Warehouse

CURRENT_DISPUTES = "disputes_current"
STATUS_HISTORY = "dispute_status_history"


def dispute_current_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite and return the current-state table, which has one row per dispute."""
    table = (warehouse or Warehouse.for_trial(spark)).table(CURRENT_DISPUTES)
    table.replace(state.current_state(read_table(spark, data_dir, "dispute_hooks")))
    return table.read()


def dispute_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite and return the history table, which has one row per dispute status period."""
    table = (warehouse or Warehouse.for_trial(spark)).table(STATUS_HISTORY)
    table.replace(state.status_history(read_table(spark, data_dir, "dispute_hooks")))
    return table.read()


def dispute_daily_exposure(
    spark: SparkSession, data_dir: str, days: DayRange = defaults.SALES_DAYS
) -> DataFrame:
    """Return the count and total amount of open disputes at the end of each day."""
    return state.daily_exposure(read_table(spark, data_dir, "dispute_hooks"), days)


def dispute_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rate, amount lost and time to decision by dispute kind and reason."""
    return state.outcomes(read_table(spark, data_dir, "dispute_hooks"))


def dispute_reply_queue(
    spark: SparkSession, data_dir: str, today: str = defaults.TODAY
) -> DataFrame:
    """Return the disputes awaiting the seller's reply, ranked by priority."""
    return state.reply_queue(read_table(spark, data_dir, "dispute_hooks"), today)


def chargeback_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly dispute rates by platform, channel, operator, payment method, brand, bank."""
    return rates.rate_by_segment(
        *read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    )


def chargeback_maturation_curve(
    spark: SparkSession, data_dir: str, today: str = defaults.TODAY
) -> DataFrame:
    """Return each monthly cohort's cumulative dispute rate by days since payment."""
    seats, webhooks = read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    return rates.maturation_curve(seats, webhooks, today)


def chargeback_by_lead_time_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispute rate by lead time, customer age and trip scope, with all subtotals."""
    seats, webhooks = read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    return rates.rate_by_lead_time_and_age(seats, webhooks)


def top_chargeback_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's top five routes by disputed amount."""
    return trips.top_routes(
        *read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    )


def disputed_trips_not_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disputed trips whose seats could still have been cancelled."""
    return trips.trips_not_travelled(
        *read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    )
