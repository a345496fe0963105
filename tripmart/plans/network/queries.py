"""Entry points that run the departure reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.network import connections, distances, prices
from tripmart.sources.tables import read_table


def route_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers' total and per-kilometre prices by route and class."""
    return prices.compare_carriers(read_table(spark, data_dir, "disponibilidade_rota"))


def fare_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model price as a base fare plus a rate per kilometre for each carrier and class."""
    return prices.fit_fare_to_distance(
        read_table(spark, data_dir, "disponibilidade_rota")
    )


def departure_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in each departure's offered price."""
    return prices.price_changes(read_table(spark, data_dir, "availability_responses"))


def fare_vs_offered_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold ticket with the offered price at the time of sale."""
    ticket_log = read_table(spark, data_dir, "ticket_responses")
    lookup_log = read_table(spark, data_dir, "availability_responses")
    return prices.match_fares_to_offers(ticket_log, lookup_log)


def departure_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onward connections for each stored departure."""
    return connections.onward_connections(
        read_table(spark, data_dir, "disponibilidade_rota")
    )


def route_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance and fewest legs from the network's main hub."""
    return distances.distances_from_hub(
        read_table(spark, data_dir, "disponibilidade_rota")
    )
