"""Validate and preview departure lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.dedup import top_n_per_key
from tripmart.operators.selective import key_list, rows_listed
from tripmart.plans.ingest import records
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse

INVALID_LOOKUPS = "availability_invalid_responses"


def validate_lookups(lookup_log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one validation result per response and quarantine invalid ones with their bodies."""
    is_invalid = F.col("verdict").isin("unreadable", "missing_fields")
    results = records.validate_lookup_responses(lookup_log).select(
        "response_id",
        "verdict",
        F.expr("array_size(records) AS records"),
        F.expr(
            "if(verdict = 'missing_fields', array_join(missing, ','), NULL) AS missing_fields"
        ),
        records.incomplete_record_count().alias("incomplete_records"),
        # Shuffle only the bodies of responses that will be quarantined.
        F.when(is_invalid, F.struct(*schemas.LOOKUP_RESPONSES.names)).alias("response"),
    )
    results = materialize(results.distinct()).rows
    quarantined = results.filter(is_invalid).select(
        "response.*", "verdict", "missing_fields"
    )
    warehouse.table(INVALID_LOOKUPS).replace(quarantined)
    return results.drop("response")


def preview_lookups(lookup_log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` next-day lookup records per run date, before deduplication."""
    with_run_date = lookup_log.withColumn("run_date", F.to_date("fetched_at"))
    next_day = with_run_date.filter("dia = run_date + 1")
    order_by = [*schemas.ROUTE_KEY, *records.RESPONSE_ORDER]
    # Every accepted response has at least one record, so the first N records are in the first N
    # responses. Rank responses without their bodies, then fully parse only the selected ones.
    accepted = (
        next_day.filter(records.is_accepted_lookup())
        .select("run_date", *order_by)
        .distinct()
    )
    top_ids = key_list(
        top_n_per_key(accepted, ["run_date"], order_by, limit, "place"), "response_id"
    )
    top_responses = records.validate_lookup_responses(
        rows_listed(next_day, "response_id", top_ids).distinct()
    )
    departures = records.departure_records(top_responses, keep=["run_date", *order_by])
    preview = top_n_per_key(
        departures, ["run_date"], [*order_by, "record_pos"], limit, "row_no"
    )
    return preview.select("run_date", "row_no", *schemas.DEPARTURES.names)
