"""Shortest-path distances from the route network's main hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_or_null
from tripmart.operators.graphs import shortest_paths
from tripmart.sources.scratch import materialize


def distances_from_hub(departures: DataFrame) -> DataFrame:
    """Compute the shortest distance and fewest legs from the node with the highest out-degree."""
    legs = (
        departures.filter(
            F.expr("grupoorigemid <> grupodestinoid")
            & (finite_or_null(F.col("km")) > 0)
        )
        .groupBy("grupoorigemid", "grupodestinoid")
        .agg(F.expr("min(km) AS km"))
    )
    # Compute both metrics in one traversal by using two disconnected copies of the graph.
    edges = legs.selectExpr(
        "*", "stack(2, 'km', km, 'legs', 1D) AS (measure, length)"
    ).selectExpr(
        "struct(measure, grupoorigemid AS place) AS node",
        "struct(measure, grupodestinoid AS place) AS neighbour",
        "length",
    )
    edges = materialize(edges).rows
    hub = edges.groupBy("node.place").count().orderBy(F.desc("count"), "place").limit(1)
    sources = hub.selectExpr(
        "place", "explode(array('km', 'legs')) AS measure"
    ).selectExpr("struct(measure, place) AS node", "place AS source")
    return (
        shortest_paths(edges, sources)
        .groupBy(F.expr("node.place AS place_id"), F.expr("source AS start_id"))
        .agg(
            F.expr("min(if(node.measure = 'km', distance, NULL)) AS shortest_km"),
            F.expr(
                "int(min(if(node.measure = 'legs', distance, NULL))) AS fewest_legs"
            ),
        )
    )
