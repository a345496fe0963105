"""Plan API requests: which services, routes and dates to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import DayRange, date_sequence, parse_typed_day
from tripmart.functions.json_records import json_object
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import skew_join
from tripmart.schemas import ROUTE_KEY

# Path of the ticket endpoint, the same on every operator's host.
TICKET_PATH = "/api-gateway/integracao/padrao/bilhete/viagem"


def first_trips(departures: DataFrame) -> DataFrame:
    """Return the earliest ``datacorrida`` per ``servico`` and ``empresaid``.

    ``known_services`` and ``carrier_services`` give the same results on this aggregate as on the
    full departures.
    """
    return (
        departures.filter("servico IS NOT NULL")
        .groupBy("servico", "empresaid")
        .agg(F.expr("min(datacorrida) AS datacorrida"))
    )


def known_services(departures: DataFrame) -> DataFrame:
    """Return one row per service, with the carrier of its earliest departure as ``empresa_id``."""
    order_by = [F.asc_nulls_last("datacorrida"), F.asc_nulls_last("empresaid")]
    earliest = keep_first(first_trips(departures), ["servico"], order_by)
    return earliest.selectExpr("servico", "empresaid AS empresa_id")


def carrier_services(departures: DataFrame) -> DataFrame:
    """Return distinct (service, carrier) pairs, since carriers can share a service number."""
    return (
        departures.selectExpr("servico", "empresaid AS empresa_id").dropna().distinct()
    )


def requested_services(backfill_requests: DataFrame) -> DataFrame:
    """Return each service requested for backfill, with the carrier from its first request."""
    return (
        backfill_requests.dropna(subset=["servico", "empresa_id"])
        .groupBy("servico")
        .agg(F.expr("min_by(empresa_id, request_id) AS empresa_id"))
    )


def ticket_requests(services: DataFrame, days: DayRange) -> DataFrame:
    """Build one request per service and ``trip_date``."""
    return services.withColumn("trip_date", days.each_day())


def with_operator(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Look up the ``operadora`` for each row's carrier; null if there is no match."""
    return skew_join(
        df, hosts.select("empresa_id", "operadora"), ["empresa_id"], "left"
    )


def ticket_calls(requests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``operadora``, ``url`` and ``request_body``; the first two are null without a host."""
    body = json_object(
        servico=F.col("servico"), data=F.col("trip_date"), empresa=F.col("empresa_id")
    )
    with_hosts = skew_join(requests.drop("operadora"), hosts, ["empresa_id"], "left")
    columns = {"url": F.concat("host", F.lit(TICKET_PATH)), "request_body": body}
    return with_hosts.withColumns(columns).drop("host")


def sold_routes(tickets: DataFrame) -> DataFrame:
    """Return the distinct (origin, destination) pairs where both values are non-null."""
    return tickets.select(*ROUTE_KEY).dropna().distinct()


def route_carriers(tickets: DataFrame, services: DataFrame) -> DataFrame:
    """Join tickets to services and return the distinct route and ``empresa_id`` combinations."""
    route_services = tickets.select(*ROUTE_KEY, "servico").dropna().distinct()
    return (
        skew_join(route_services, services, ["servico"])
        .select(*ROUTE_KEY, "empresa_id")
        .distinct()
    )


def route_lookups(routes: DataFrame, days: DayRange) -> DataFrame:
    """Build one departure lookup per route and ``dia``."""
    return routes.withColumn("dia", days.each_day())


def requested_days(backfill_requests: DataFrame) -> DataFrame:
    """Explode user-entered date ranges to one row per ``trip_date``, tagged with a ``source``.

    A request without dates defaults to the day before it was made ('default'). A parseable range
    yields all its days ('range'), or no rows if reversed. Any other request yields one row with a
    null date ('unreadable').
    """
    has_no_dates = F.isnull("data_inicio") & F.isnull("data_fim")
    default_date = F.date_sub(F.to_date("requested_at"), 1)
    bounds = {
        bound: F.when(has_no_dates, default_date).otherwise(
            parse_typed_day(F.col(input_col))
        )
        for bound, input_col in (("_first", "data_inicio"), ("_last", "data_fim"))
    }
    is_parseable = F.isnotnull("_first") & F.isnotnull("_last")
    source = (
        F.when(has_no_dates, "default")
        .when(is_parseable, "range")
        .otherwise("unreadable")
    )
    return (
        backfill_requests.withColumns(bounds)
        .withColumn("source", source)
        .withColumn(
            "trip_date", F.explode_outer(date_sequence(F.col("_first"), F.col("_last")))
        )
        .filter("trip_date IS NOT NULL OR source = 'unreadable'")
        .select("request_id", "trip_date", "source", "empresa_id", "servico")
    )
