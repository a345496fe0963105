"""Individual steps of the ticket and departure loads, in execution order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.dates import DayRange, parse_typed_day
from tripmart.functions.json_records import parse_record_maps
from tripmart.functions.numbers import clean_id, zero_if_unknown
from tripmart.operators.columns import conform_to_schema
from tripmart.operators.dedup import dedup_counts
from tripmart.plans.defaults import COMING_DAYS, RUN_DATE, TRIP_DAYS
from tripmart.plans.history.repair import placeholders_to_null
from tripmart.plans.ingest import records, requests, stages
from tripmart.plans.ingest.answers import (
    LOOKUP_LOG,
    TICKET_LOG,
    LoggedAnswers,
    earliest_responses,
)
from tripmart.plans.ingest.queries import logged_ingest
from tripmart.sources.tables import read_table, read_tables

_ID_COLUMNS = [name.lower() for name in schemas.TICKET_ID_FIELDS]


def relative_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket and departure dates for a run on the day of each backfill request."""
    return read_table(spark, data_dir, "backfill_requests").selectExpr(
        "request_id",
        "to_date(requested_at) - 1 AS ticket_day",
        "to_date(requested_at) + 1 AS departure_day",
    )


def date_parse_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually entered backfill dates to zero-padded strings, or null if unparseable."""
    date_columns = ["data_inicio", "data_fim"]
    normalized = [
        parse_typed_day(F.col(name)).cast("string").alias(name) for name in date_columns
    ]
    return read_table(spark, data_dir, "backfill_requests").select(
        "request_id", *normalized
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each backfill request with a valid date range into one row per day."""
    days_df = requests.requested_days(read_table(spark, data_dir, "backfill_requests"))
    return days_df.filter("source = 'range'").select("request_id", "trip_date")


def dedup_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per known service, with the carrier used in its requests."""
    return requests.known_services(read_table(spark, data_dir, stages.DEPARTURE_TABLE))


def cross_keys_days(
    spark: SparkSession, data_dir: str, days: DayRange = TRIP_DAYS
) -> DataFrame:
    """Build one ticket request for every known service and day."""
    return requests.ticket_requests(dedup_services(spark, data_dir), days)


def json_request_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL and JSON body of each request in the ticket log."""
    log_df, hosts_df = read_tables(spark, data_dir, TICKET_LOG, "carrier_hosts")
    return requests.ticket_calls(
        log_df.select(*schemas.TICKET_REQUEST_KEY).distinct(), hosts_df
    )


def fetch_tickets(
    spark: SparkSession, data_dir: str, days: DayRange = TRIP_DAYS
) -> DataFrame:
    """Return every ticket request with its raw response, if any."""
    source = LoggedAnswers(read_table(spark, data_dir, TICKET_LOG))
    responses_df = source.ticket_answers(cross_keys_days(spark, data_dir, days), days)
    return responses_df.select(*schemas.TICKET_RESPONSES.names)


def fetch_status_gate(
    spark: SparkSession, data_dir: str, days: DayRange = TRIP_DAYS
) -> DataFrame:
    """Keep ticket responses with HTTP status 200, the only ones that are parsed."""
    return fetch_tickets(spark, data_dir, days).filter(records.IS_HTTP_OK)


def skip_failed_requests(
    spark: SparkSession, data_dir: str, days: DayRange = TRIP_DAYS
) -> DataFrame:
    """Return each ticket request's record count, or the failure reason if the load skips it."""
    validated_df = records.validate_ticket_responses(
        fetch_tickets(spark, data_dir, days)
    )
    return validated_df.select(*schemas.TICKET_REQUEST_KEY, "record_count", "failure")


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the lookup log as a JSON string, including unexpected fields."""
    exploded = F.posexplode(parse_record_maps(F.col("body"))).alias(
        "record_pos", "record"
    )
    records_df = read_table(spark, data_dir, LOOKUP_LOG).select("response_id", exploded)
    return records_df.withColumn("record", F.to_json("record"))


def lateral_lookup(
    spark: SparkSession, data_dir: str, days: DayRange = TRIP_DAYS
) -> DataFrame:
    """Explode each ticket response into zero or more raw records, before cleaning."""
    return records.raw_ticket_records(fetch_tickets(spark, data_dir, days)).drop(
        "record_pos"
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every record in the ticket log to the ticket table schema."""
    return conform_to_schema(
        records.ticket_records(read_table(spark, data_dir, TICKET_LOG)), schemas.TICKETS
    )


def sentinel_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged record's agency and clerk IDs as strings, with '0' for unknown values."""
    id_exprs = {name: zero_if_unknown(F.col(name)) for name in _ID_COLUMNS}
    return _raw_ids(spark, data_dir).withColumns(id_exprs)


def cast_id_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each logged record's agency and clerk IDs to the integers that the load stores."""
    return _raw_ids(spark, data_dir).withColumns(
        {name: clean_id(F.col(name)) for name in _ID_COLUMNS}
    )


def dedup_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tickets across all logged requests, keeping the first record of each ticket."""
    return stages.deduplicate_tickets(
        earliest_responses(read_table(spark, data_dir, TICKET_LOG))
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, removed and kept by ticket deduplication."""
    responses_df = earliest_responses(read_table(spark, data_dir, TICKET_LOG))
    return dedup_counts(
        records.raw_ticket_records(responses_df, schemas.TICKET_KEY), schemas.TICKET_KEY
    )


def ticket_ingest(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run a trial ticket load and return the routes it passes to the departure load."""
    return requests.sold_routes(
        logged_ingest(spark, data_dir).daily_tickets(run_date).rows
    )


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (origin, destination) pairs of the stored tickets."""
    tickets_df = read_table(spark, data_dir, stages.TICKET_TABLE)
    return requests.sold_routes(placeholders_to_null(tickets_df))


def fetch_availability(
    spark: SparkSession, data_dir: str, days: DayRange = COMING_DAYS
) -> DataFrame:
    """Return the raw departure lookup responses for every stored route and day."""
    source = LoggedAnswers(*read_tables(spark, data_dir, TICKET_LOG, LOOKUP_LOG))
    return source.lookup_answers(
        requests.route_lookups(distinct_routes(spark, data_dir), days), days
    )


def empty_result_schema(
    spark: SparkSession, data_dir: str, days: DayRange = COMING_DAYS
) -> DataFrame:
    """Parse departures from the lookups. Empty responses add no rows and preserve the schema."""
    validated_df = records.validate_lookup_responses(
        fetch_availability(spark, data_dir, days)
    )
    return records.departure_records(validated_df).drop("record_pos")


def project_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the required fields of logged departures, skipping responses that lack any of them."""
    return records.departure_records(
        _read_validated_lookups(spark, data_dir), keep=["response_id"]
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` logged departures in lookup order, before deduplication."""
    sort_keys = [*schemas.LOOKUP_KEY, *records.RESPONSE_ORDER]
    df = records.departure_records(
        _read_validated_lookups(spark, data_dir), keep=sort_keys
    )
    return (
        df.orderBy(*sort_keys, "record_pos")
        .limit(count)
        .select(*schemas.DEPARTURES.names)
    )


def dedup_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate departures across the entire lookup log, keeping the first record of each."""
    return stages.deduplicate_departures(_read_validated_lookups(spark, data_dir))


def availability_ingest(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run both stages of a trial daily load and return its counts."""
    return logged_ingest(spark, data_dir).catch_up(run_date, run_date)


def _raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, TICKET_LOG)
    return records.raw_ticket_records(log_df, _ID_COLUMNS, keep=["response_id"])


def _read_validated_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.validate_lookup_responses(read_table(spark, data_dir, LOOKUP_LOG))
