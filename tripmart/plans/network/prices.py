"""Compare offered prices by carrier, by distance, over time and against the fares paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_minute
from tripmart.functions.numbers import finite_or_null
from tripmart.operators.dedup import keep_first
from tripmart.operators.ordered import as_of_join, totals_with_median, with_previous
from tripmart.plans.ingest import records
from tripmart.plans.sales.tickets import SOLD, fare

_DEPARTURE_KEYS = ["empresaid", "servico", "grupoorigemid", "grupodestinoid", "saida"]
# Fitted values this close to zero are floating-point noise.
_TOLERANCE = 0.0001


def compare_carriers(departures: DataFrame) -> DataFrame:
    """Return each carrier's minimum, median and per-km price and its rank, by route and class."""
    market_keys = ["grupoorigemid", "grupodestinoid", "classe"]
    offers = _priced_offers(
        departures.dropna(subset=["grupoorigemid", "grupodestinoid"])
    )
    has_distance = _is_positive("km")
    carrier_stats = totals_with_median(
        offers,
        [*market_keys, "empresaid"],
        "preco",
        offers=F.count("*"),
        measured_price=F.sum(F.when(has_distance, F.col("preco"))),
        measured_km=F.sum(F.when(has_distance, F.col("km"))),
    )
    # Window partitions hold one row per carrier, so their size does not grow with data volume.
    rank = F.rank().over(Window.partitionBy(*market_keys).orderBy("median_price"))
    return carrier_stats.selectExpr(
        *market_keys,
        "empresaid",
        "offers",
        "least AS min_price",
        "lower_median AS median_price",
        "measured_price / measured_km AS price_per_km",
    ).withColumn("price_rank", rank)


def fit_fare_to_distance(departures: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on distance per carrier and class, in one pass."""
    offers = _priced_offers(
        departures.filter(F.isnotnull("classe") & _is_positive("km"))
    )
    residual_sum_squares = (
        "regr_syy(preco, km) - regr_slope(preco, km) * regr_sxy(preco, km)"
    )
    regression_stats = {
        "base_fare": F.regr_intercept("preco", "km"),
        "rate_per_km": F.regr_slope("preco", "km"),
        "rmse": F.expr(f"sqrt(greatest({residual_sum_squares}, 0) / count(*))"),
    }
    has_km_variance = F.min("km") < F.max("km")
    estimates = [
        F.when(
            has_km_variance, F.when(F.abs(value) <= _TOLERANCE, 0.0).otherwise(value)
        ).alias(name)
        for name, value in regression_stats.items()
    ]
    return offers.groupBy("empresaid", "classe").agg(
        F.count("*").alias("offers"), *estimates
    )


def price_changes(lookup_log: DataFrame) -> DataFrame:
    """Return departure price changes between consecutive lookups, with the seats sold in between."""
    offers = _looked_up_offers(lookup_log).dropna(subset=_DEPARTURE_KEYS)
    value_cols = ["preco", "poltronaslivres"]
    observations = keep_first(
        offers, [*_DEPARTURE_KEYS, "response_id"], ["record_pos"]
    ).select(*_DEPARTURE_KEYS, *records.RESPONSE_ORDER, *value_cols)
    lagged = with_previous(
        observations, _DEPARTURE_KEYS, records.RESPONSE_ORDER, value_cols
    )
    return lagged.filter("preco <> previous.preco").selectExpr(
        *_DEPARTURE_KEYS,
        "response_id",
        "fetched_at",
        "previous.preco AS previous_preco",
        "preco",
        "bigint(previous.poltronaslivres) - poltronaslivres AS seats_sold",
    )


def match_fares_to_offers(ticket_log: DataFrame, lookup_log: DataFrame) -> DataFrame:
    """Join each sale's fare to its departure's latest offered price as of the time of sale."""
    join_keys = ["servico", "origem", "destino", "datahoraviagem"]
    columns = ["transacaoid", "status", "tarifa", "datahoravenda", *join_keys]
    raw_tickets = records.raw_ticket_records(
        ticket_log, columns, keep=records.RESPONSE_ORDER
    )
    sold_tickets = raw_tickets.filter(f"{SOLD} AND transacaoid IS NOT NULL")
    sales = keep_first(sold_tickets, ["transacaoid"], records.RECORD_ORDER).select(
        "transacaoid",
        fare().alias("fare"),
        *join_keys,
        parse_minute(F.col("datahoravenda")).alias("time"),
    )
    offers = _looked_up_offers(lookup_log).selectExpr(
        "servico",
        "string(grupoorigemid) AS origem",
        "string(grupodestinoid) AS destino",
        "saida AS datahoraviagem",
        "fetched_at AS time",
        "response_id",
        "-record_pos AS earliness",
        "preco",
    )
    joined = as_of_join(
        sales, offers, join_keys, "time", ["response_id", "earliness", "preco"]
    )
    return joined.selectExpr(
        "transacaoid",
        "fare",
        "latest.preco AS offered_price",
        "latest.time AS offered_at",
    )


def _is_positive(col_name: str) -> Column:
    return finite_or_null(F.col(col_name)) > 0


def _priced_offers(departures: DataFrame) -> DataFrame:
    """Deduplicate rows with a carrier and a finite, positive price, then normalize ``classe``."""
    valid_offers = departures.filter(F.isnotnull("empresaid") & _is_positive("preco"))
    return valid_offers.distinct().withColumn("classe", F.upper(F.trim("classe")))


def _looked_up_offers(lookup_log: DataFrame) -> DataFrame:
    validated = records.validate_lookup_responses(lookup_log)
    offers = records.departure_records(validated, keep=records.RESPONSE_ORDER)
    return offers.filter("preco IS NOT NULL")
