"""Find the onward connections available for each departure.

Joining arrivals to departures directly would cause a row explosion at hubs. Since times have minute
precision, departures are pre-aggregated by location and minute, and each arrival is evaluated over
a forward range window. Buses returning to the passenger's origin are counted the same way and
subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import MINUTE, epoch_micros, parse_minute, floor_to_units
from tripmart.operators.columns import union_all
from tripmart.operators.dedup import top_n_per_key
from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import materialize

_DEPARTURE_KEYS = ["servico", "grupoorigemid", "grupodestinoid", "saida", "chegada"]
_MINUTES_PER_DAY = 1440


def onward_connections(
    departures: DataFrame, min_wait: int = 30, max_wait: int = 240
) -> DataFrame:
    """Return each departure's connection count and earliest connection within the wait range."""
    wait_range = (min_wait, max_wait)
    schedule = departures.select(*_DEPARTURE_KEYS).distinct()
    schedule = schedule.withColumns(
        {"leaves": _epoch_minute("saida"), "arrives": _epoch_minute("chegada")}
    )
    trips = materialize(schedule.dropna()).rows
    # `other` is the destination for a departure event and the origin for an arrival event.
    events = trips.selectExpr("""stack(2,
            grupoorigemid, grupodestinoid, leaves, servico,
            grupodestinoid, grupoorigemid, arrives, NULL
        ) AS (place, other, minute, leaving_servico)""")
    by_direction = events.groupBy("place", "other", "minute").agg(
        F.expr("count(leaving_servico) AS buses"),
        F.expr("min(leaving_servico) AS servico"),
        F.expr("max(leaving_servico IS NULL) AS has_arrival"),
    )
    return_counts = _aggregate_wait_window(
        by_direction, ["place", "other"], wait_range, going_back=F.sum("buses")
    )

    arrivals = trips.selectExpr(
        *_DEPARTURE_KEYS,
        "grupodestinoid AS place",
        "grupoorigemid AS other",
        "arrives AS minute",
    )
    arrivals = skew_join(
        arrivals, _connection_candidates(by_direction, wait_range), ["place", "minute"]
    )
    arrivals = skew_join(arrivals, return_counts, ["place", "other", "minute"])
    return arrivals.withColumn(
        "next", F.expr("if(best.other = other, second, best)")
    ).selectExpr(
        *_DEPARTURE_KEYS,
        "coalesce(leaving, 0) - coalesce(going_back, 0) AS connections",
        "next.servico AS next_servico",
        "next.other AS next_destino",
        "int(next.minute - minute) AS wait_minutes",
    )


def _connection_candidates(
    by_direction: DataFrame, wait_range: tuple[int, int]
) -> DataFrame:
    """Count departures in the wait range and pick two candidates per location and arrival minute.

    ``best`` and ``second`` have different destinations, so at most one returns to a passenger's
    origin. Two candidates per minute are therefore sufficient.
    """
    group_keys = ["place", "minute"]
    totals = by_direction.groupBy(*group_keys).agg(
        F.expr("sum(buses) AS buses"), F.expr("max(has_arrival) AS has_arrival")
    )
    candidates = top_n_per_key(
        by_direction.filter("buses > 0"), group_keys, ["servico", "other"], 2, "choice"
    ).selectExpr(*group_keys, "struct(minute, servico, other) AS candidate")
    windowed = _aggregate_wait_window(
        union_all([totals, candidates]),
        ["place"],
        wait_range,
        leaving=F.sum("buses"),
        candidates=F.collect_list("candidate"),
    )
    return windowed.withColumn("best", F.array_min("candidates")).selectExpr(
        *group_keys,
        "leaving",
        "best",
        "array_min(filter(candidates, bus -> bus.other <> best.other)) AS second",
    )


def _aggregate_wait_window(
    df: DataFrame,
    keys: Sequence[str],
    wait_range: tuple[int, int],
    **aggregations: Column,
) -> DataFrame:
    """Aggregate the rows that fall within ``wait_range`` after each arrival minute.

    Each window partition holds one day plus an overlap copied from the start of the next, which
    bounds its size even at a hub.
    """
    day_expr = f"floor(minute / {_MINUTES_PER_DAY})"
    partition_days_expr = f"explode(sequence(floor((minute - {wait_range[1]}) / {_MINUTES_PER_DAY}), {day_expr}))"
    window = (
        Window.partitionBy(*keys, "day").orderBy("minute").rangeBetween(*wait_range)
    )
    return (
        df.withColumn("day", F.expr(partition_days_expr))
        .withColumns({name: agg.over(window) for name, agg in aggregations.items()})
        .filter(f"has_arrival AND day = {day_expr}")
        .select(*keys, "minute", *aggregations)
    )


def _epoch_minute(col_name: str) -> Column:
    return floor_to_units(epoch_micros(parse_minute(F.col(col_name))), MINUTE)
