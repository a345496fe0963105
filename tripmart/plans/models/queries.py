"""Entry points that run the models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import DayRange
from tripmart.plans import defaults
from tripmart.plans.models import anomalies, demand, risk, segments, wins
from tripmart.sources.tables import read_table, read_tables
from tripmart.sources.warehouse import Warehouse


def chargeback_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = defaults.RISK_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train and save the risk model, then score orders paid on or after the cutoff."""
    seats = read_table(spark, data_dir, "tickets_all")
    webhooks = read_table(spark, data_dir, "dispute_hooks")
    return risk.train_and_score(
        seats, webhooks, cutoff, warehouse or Warehouse.for_trial(spark)
    )


def dispute_win_model(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.WIN_CUTOFF
) -> DataFrame:
    """Predict the win probability of each dispute created on or after the cutoff."""
    return wins.predict_win_probabilities(
        *read_tables(spark, data_dir, "tickets_all", "dispute_hooks"), cutoff
    )


def route_demand_forecast(
    spark: SparkSession, data_dir: str, days: DayRange = defaults.FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual daily ticket sales per route for the given days."""
    return demand.forecast_demand(read_table(spark, data_dir, "rota"), days)


def customer_segments(
    spark: SparkSession, data_dir: str, today: str = defaults.TODAY
) -> DataFrame:
    """Return each customer's purchase behaviour features and assigned segment."""
    seats, webhooks = read_tables(spark, data_dir, "tickets_all", "dispute_hooks")
    return segments.customer_segments(seats, webhooks, today)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score and top contributing feature."""
    return anomalies.anomaly_scores(read_table(spark, data_dir, "tickets_all"))
