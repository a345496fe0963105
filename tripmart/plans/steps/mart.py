"""Individual build steps and derived columns of the anti-fraud mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.columns import select_as
from tripmart.plans.mart import rows
from tripmart.sources.tables import read_table, read_tables

_SEATS, _HOOKS = "tickets_all", "dispute_hooks"


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join seats to dispute notifications on order ID, keeping duplicates."""
    seats_df, notifications_df = read_tables(spark, data_dir, _SEATS, _HOOKS)
    return seats_df.join(
        notifications_df, seats_df["ord_id"] == notifications_df["order_id"]
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold seats, disputed or not, with the mart's column names."""
    seats_df = read_table(spark, data_dir, _SEATS)
    return select_as(
        seats_df,
        {new: old for new, old in rows.MART_COLUMNS.items() if old in seats_df.columns},
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct pairs of seats and parseable notifications, without derived columns."""
    seats_df, notifications_df = read_tables(spark, data_dir, _SEATS, _HOOKS)
    return rows.seat_notification_pairs(
        seats_df, rows.distinct_notifications(notifications_df)
    )


def chargeback_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anti-fraud mart without writing it."""
    return rows.mart_rows(*read_tables(spark, data_dir, _SEATS, _HOOKS))


def classify_trip_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each seat's trip as intrastate or interstate."""
    seats_df = read_table(spark, data_dir, _SEATS)
    return _select_derived_column(
        seats_df, "tipo_de_viagem", "ord_id", "ori_state", "des_state"
    )


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each seat's route label from its origin and destination."""
    seats_df = read_table(spark, data_dir, _SEATS)
    return _select_derived_column(seats_df, "rota", "ord_id", "ori_name", "des_name")


def birth_minus_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer birth date minus payment time (a negative duration) for each seat."""
    seats_df = read_table(spark, data_dir, _SEATS)
    return _select_derived_column(
        seats_df, "idade_titular", "ord_id", "cus_birthdate", "pay_created_at"
    )


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from payment to departure for each seat."""
    seats_df = read_table(spark, data_dir, _SEATS)
    return _select_derived_column(
        seats_df, "antecipacao", "ord_id", "pay_created_at", "res_departure_at"
    )


def cast_amount_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's disputed amount as a string and as a double."""
    df = read_table(spark, data_dir, _HOOKS)
    return df.select(
        "hook_id", "amount_disputed", rows.disputed_amount().alias("valor_do_cbk")
    )


def dispute_reply_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days allowed to reply to each notification."""
    df = read_table(spark, data_dir, _HOOKS)
    return _select_derived_column(
        df, "prazo_de_disputa", "hook_id", "received_date", "reply_by_date"
    )


def chargeback_maturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from payment to notification receipt for each mart row."""
    pairs_df = distinct_rows(spark, data_dir)
    return _select_derived_column(
        pairs_df, "maturacao_de_cbk", "ord_id", "pay_created_at", "received_date"
    )


def classify_trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mart row by whether the trip had departed when the notification arrived."""
    pairs_df = distinct_rows(spark, data_dir)
    return _select_derived_column(
        pairs_df, "status_da_viagem", "ord_id", "res_departure_at", "received_date"
    )


def _select_derived_column(
    table: DataFrame, column_name: str, *input_columns: str
) -> DataFrame:
    return table.select(*input_columns).withColumn(
        column_name, rows.derived_columns()[column_name]
    )
