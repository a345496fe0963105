"""Streaming queries over the ticket and lookup response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.dedup import deduplicate_stream
from tripmart.operators.joins import broadcast_if_small
from tripmart.plans.ingest import records
from tripmart.plans.ingest.requests import with_operator
from tripmart.plans.ingest.stages import failed_requests
from tripmart.streaming.runner import Streams

LIVE_TICKETS = "rota_live"
LIVE_TICKET_REJECTS = "rota_live_rejects"
LIVE_DEPARTURES = "disponibilidade_rota_live"
LIVE_LOOKUP_QUARANTINE = "disponibilidade_rota_live_quarantine"
API_HEALTH = "ticket_api_health"

_HEALTH_WINDOW = "15 minutes"
_ALERT_MIN_CALLS = 5
_ALERT_FAILURE_RATE = 0.25


def start_ticket_ingest(ticket_log: DataFrame, runner: Streams) -> None:
    """Upsert the earliest fetched record per ticket, even if responses arrive out of order."""
    ticket_records = records.ticket_records(ticket_log, keep=records.RESPONSE_ORDER)
    earliest = F.min(
        F.struct(*records.RECORD_ORDER, *schemas.TICKET_NON_KEY_COLUMNS)
    ).alias("earliest")
    tickets = (
        ticket_records.groupBy(*schemas.TICKET_KEY)
        .agg(earliest)
        .select("*", "earliest.*")
    )
    runner.upsert(
        tickets.select(*schemas.TICKETS.names), LIVE_TICKETS, schemas.TICKET_KEY
    )
    failed = failed_requests(records.validate_ticket_responses(ticket_log))
    runner.set_aside(failed, LIVE_TICKET_REJECTS, "response_id")


def start_latest_departures(lookup_log: DataFrame, runner: Streams) -> None:
    """Upsert the latest record per departure, with its first-seen and last-seen timestamps."""
    validated = records.validate_lookup_responses(lookup_log)
    version = F.struct(
        *records.RESPONSE_ORDER,
        -F.col("record_pos"),
        *schemas.DEPARTURE_NON_KEY_COLUMNS,
    )
    departures = (
        records.departure_records(validated, keep=records.RESPONSE_ORDER)
        .groupBy(*schemas.DEPARTURE_KEY)
        .agg(F.max(version).alias("newest"), F.expr("min(fetched_at) AS first_seen"))
        .select("*", "newest.*")
        .selectExpr(*schemas.DEPARTURES.names, "first_seen", "fetched_at AS last_seen")
    )
    runner.upsert(departures, LIVE_DEPARTURES, schemas.DEPARTURE_KEY)
    rejected = records.rejected_lookup_responses(validated)
    runner.set_aside(rejected, LIVE_LOOKUP_QUARANTINE, "response_id")


def start_api_health(ticket_log: DataFrame, hosts: DataFrame, runner: Streams) -> None:
    """Count calls and failures per operator and 15-minute window, and flag high failure rates."""
    calls = ticket_log.select(
        "response_id", "empresa_id", "fetched_at", "status_code", "elapsed_ms"
    )
    # Prefer a broadcast join: stateful streams get no skew join optimization, and one carrier
    # may account for most of the calls.
    health = (
        with_operator(deduplicate_stream(calls), broadcast_if_small(hosts))
        .groupBy("operadora", F.window("fetched_at", _HEALTH_WINDOW))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(status_code = 200) AS ok_calls"),
            F.expr("count_if(status_code = 429) AS rate_limited"),
            F.expr("count_if(status_code IS NULL) AS no_answer"),
            F.expr("count_if(status_code NOT IN (200, 429)) AS other_failures"),
            F.expr("max(elapsed_ms) AS max_elapsed_ms"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    alert_condition = f"calls >= {_ALERT_MIN_CALLS} AND calls - ok_calls > calls * {_ALERT_FAILURE_RATE}"
    runner.upsert(
        health.withColumn("is_alert", F.expr(alert_condition)),
        API_HEALTH,
        health.columns[:2],
    )
