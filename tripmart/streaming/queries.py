"""Entry points for running the streaming queries over a directory of input tables.

By default, each function processes the available files into a new temporary warehouse and returns
its output table. If ``streams`` uses a warehouse that the query has already written to, the query
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.tables import read_table
from tripmart.streaming import cards, disputes, responses
from tripmart.streaming.runner import Streams


def stream_ticket_ingest(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return one record per ticket across all responses."""
    streams = streams or Streams.for_trial(spark)
    responses.start_ticket_ingest(streams.source(data_dir, "ticket_responses"), streams)
    return streams.wait().read(responses.LIVE_TICKETS)


def stream_availability_latest(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return the latest price, class and available seats for each departure."""
    streams = streams or Streams.for_trial(spark)
    responses.start_latest_departures(
        streams.source(data_dir, "availability_responses"), streams
    )
    return streams.wait().read(responses.LIVE_DEPARTURES)


def stream_api_health(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return API calls, failures and alerts per operator and 15-minute window."""
    streams = streams or Streams.for_trial(spark)
    hosts = read_table(spark, data_dir, "carrier_hosts")
    responses.start_api_health(
        streams.source(data_dir, "ticket_responses"), hosts, streams
    )
    return streams.wait().read(responses.API_HEALTH)


def stream_chargeback_mart(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return the anti-fraud mart, built incrementally from dispute notifications."""
    streams = streams or Streams.for_trial(spark)
    seats = read_table(spark, data_dir, "tickets_all")
    disputes.start_mart(streams.source(data_dir, "dispute_hooks"), seats, streams)
    return streams.wait().read(disputes.LIVE_MART)


def stream_dispute_state(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return each dispute's current status, flagging those that were reopened."""
    streams = streams or Streams.for_trial(spark)
    disputes.start_dispute_state(streams.source(data_dir, "dispute_hooks"), streams)
    return streams.wait().read(disputes.LIVE_DISPUTES)


def stream_early_disputes(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return disputes opened within three days of payment."""
    streams = streams or Streams.for_trial(spark)
    seats, webhooks = (
        streams.source(data_dir, name) for name in ("tickets_all", "dispute_hooks")
    )
    disputes.start_early_disputes(seats, webhooks, streams)
    return streams.wait().read(disputes.EARLY_DISPUTES)


def stream_card_bursts(
    spark: SparkSession, data_dir: str, streams: Streams | None = None
) -> DataFrame:
    """Return bursts of orders paid with the same card."""
    streams = streams or Streams.for_trial(spark)
    cards.start_card_bursts(streams.source(data_dir, "tickets_all"), streams)
    return streams.wait().read(cards.CARD_BURSTS)
