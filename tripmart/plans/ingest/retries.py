"""Derive retry outcomes from the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dedup import top_n_per_key, keep_first
from tripmart.operators.selective import key_list, rows_listed
from tripmart.plans.ingest.records import RESPONSE_ORDER, validate_ticket_responses
from tripmart.schemas import TICKET_REQUEST_KEY
from tripmart.sources.api import CallPolicy


def request_outcomes(ticket_log: DataFrame, policy: CallPolicy) -> DataFrame:
    """Return one outcome per request and ``run_date``, replaying responses as successive attempts.

    HTTP 200 ('ok' or 'unreadable') and a missing response ('error') are terminal. Any other status
    triggers a delay and a retry; once attempts are exhausted, the outcome is 'refused'.
    """
    request_key = [*TICKET_REQUEST_KEY, "run_date"]
    responses = (
        validate_ticket_responses(ticket_log)
        .withColumn("run_date", F.to_date("fetched_at"))
        .select(*request_key, *RESPONSE_ORDER, "status_code", "record_count")
        .distinct()
        .withColumn("refused", F.expr("coalesce(status_code <> 200, false)"))
    )
    attempts = top_n_per_key(
        responses, request_key, RESPONSE_ORDER, policy.attempts, "attempts"
    )
    # Keep the first terminal response, or the last attempt if all were refused.
    final_attempts = keep_first(
        attempts, request_key, ["refused", F.expr("if(refused, -attempts, attempts)")]
    )
    return final_attempts.selectExpr(
        *request_key,
        """CASE WHEN refused THEN 'refused'
                WHEN status_code IS NULL THEN 'error'
                WHEN record_count IS NULL THEN 'unreadable'
                ELSE 'ok' END AS outcome""",
        "attempts",
        "response_id",
        "status_code",
        f"if(refused, attempts, attempts - 1) * {policy.pause_seconds} AS pause_seconds",
        "coalesce(record_count, 0) AS records",
    )


def recovered_responses(ticket_log: DataFrame) -> DataFrame:
    """Return the first valid response for each request whose initial response failed.

    A load without retries misses these trips even though their tickets are in the log.
    """
    recovered_ids = (
        validate_ticket_responses(ticket_log)
        .withColumn("response", F.struct(*RESPONSE_ORDER))
        .groupBy(*TICKET_REQUEST_KEY)
        .agg(
            F.expr("min(response) AS first"),
            F.expr("min(if(failure IS NULL, response, NULL)) AS first_usable"),
        )
        .filter("first_usable > first")
        .select("first_usable.response_id")
    )
    return rows_listed(
        ticket_log, "response_id", key_list(recovered_ids, "response_id")
    )
