"""Entry points that compute fraud signals from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.fraud import identifiers, names, rings, summaries, velocity
from tripmart.sources.tables import read_table, read_tables

_SEATS_AND_HOOKS = ("tickets_all", "dispute_hooks")


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's recent order counts and cumulative account count for each card order."""
    return velocity.card_velocity(read_table(spark, data_dir, "tickets_all"))


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history features for each order as of payment time."""
    return velocity.customer_history(*read_tables(spark, data_dir, *_SEATS_AND_HOOKS))


def blocklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose card, email address or phone was blocklisted by an earlier chargeback."""
    return identifiers.blocklist_hits(*read_tables(spark, data_dir, *_SEATS_AND_HOOKS))


def holder_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit distances from each order's cardholder to its customer and passenger names."""
    return names.holder_name_match(read_table(spark, data_dir, "tickets_all"))


def customer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings linked by shared cards, email addresses or phone numbers."""
    return rings.customer_rings(*read_tables(spark, data_dir, *_SEATS_AND_HOOKS))


def dispute_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each account to the nearest account with a lost chargeback."""
    return rings.dispute_proximity(*read_tables(spark, data_dir, *_SEATS_AND_HOOKS))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the time from payment to departure."""
    return summaries.lead_time_quantiles(
        *read_tables(spark, data_dir, *_SEATS_AND_HOOKS)
    )


def approx_frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that pay for a disproportionate share of seats (heavy hitters)."""
    return summaries.frequent_cards(read_table(spark, data_dir, "tickets_all"))


def order_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of orders for manual review."""
    return summaries.review_sample(*read_tables(spark, data_dir, *_SEATS_AND_HOOKS))
