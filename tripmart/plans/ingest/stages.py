"""The ticket and departure write stages: turn responses into deduplicated rows and rejects.

Each stage publishes its main table last, under the run's label. That commit is also the stage's
completion marker, so the marker and the data are always consistent. Retrying a stage for missing
responses adds a numbered load containing only the rows that the run has not yet written.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.errors import QuarantineError
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import skew_join
from tripmart.plans.ingest import records
from tripmart.plans.ingest.answers import CALL_SKIPPED
from tripmart.session import run_concurrently
from tripmart.sources.scratch import cached, materialize
from tripmart.sources.warehouse import Commit, Table, Warehouse

logger = logging.getLogger(__name__)

TICKET_TABLE = "rota"
OPERATOR_TICKET_TABLE = "rota_por_operadora"
DEPARTURE_TABLE = "disponibilidade_rota"
TICKET_REJECTS = "ticket_rejects"
TICKET_RETRIES = "ticket_retries"
LOOKUP_QUARANTINE = "availability_quarantine"
_RESPONSE_COUNTS = (
    "coalesce(sum(record_count), 0) AS records_read",
    f"count(if({CALL_SKIPPED}, 1, NULL)) AS calls_open",
)


class StageResult(NamedTuple):
    """The rows appended by a stage and its metrics."""

    rows: DataFrame
    report: Mapping[str, int]


def list_run_loads(table: Table, run: str) -> list[Commit]:
    """List a run's commits to a table: the initial load followed by any retries."""
    return list(
        takewhile(bool, (table.find(retry_label(run, number)) for number in count()))
    )


def retry_label(run: str, retry_number: int) -> str:
    """Return the commit label for a retry; retry 0 is the initial run."""
    return f"{run} retry {retry_number}" if retry_number else run


def find_completed_stage(
    warehouse: Warehouse, table_name: str, run: str
) -> StageResult | None:
    """Return the rows and latest metrics a run published to a table, or None if it has not."""
    table = warehouse.table(table_name)
    loads = list_run_loads(table, run)
    return StageResult(table.read_load(*loads), loads[-1].report) if loads else None


def deduplicate_tickets(responses: DataFrame, per_operator: bool = False) -> DataFrame:
    """Keep the first record per ticket, ordered by requested date, service, carrier and position."""
    return _keep_first_tickets(responses, ["operadora"] if per_operator else []).drop(
        "request"
    )


def _keep_first_tickets(responses: DataFrame, extra_keys: list[str]) -> DataFrame:
    request_expr = "struct(trip_date, servico, empresa_id) AS request"
    tickets = records.ticket_records(responses, keep=[*extra_keys, request_expr])
    deduped = keep_first(
        tickets, [*extra_keys, *schemas.TICKET_KEY], ["request", "record_pos"]
    )
    return deduped.drop("record_pos")


def deduplicate_departures(validated: DataFrame) -> DataFrame:
    """Keep the first record per departure, ordered by lookup key and then by arrival."""
    departures = records.departure_records(
        validated, keep=[*schemas.LOOKUP_KEY, *records.RESPONSE_ORDER]
    )
    order_by = [*schemas.LOOKUP_KEY, *records.RECORD_ORDER]
    return keep_first(departures, schemas.DEPARTURE_KEY, order_by).drop(*order_by)


def failed_requests(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their ``failure`` reason."""
    has_operator = "operadora" in validated.columns
    failure = (
        "if(operadora IS NULL, 'no_host', failure) AS failure"
        if has_operator
        else "failure"
    )
    return validated.filter("failure IS NOT NULL").selectExpr(
        *schemas.TICKET_RESPONSES.names, failure
    )


def append_tickets(
    responses: DataFrame, warehouse: Warehouse, run: str, per_operator: bool = False
) -> StageResult:
    """Append deduplicated tickets and write failed requests to the rejects table."""
    table_name = OPERATOR_TICKET_TABLE if per_operator else TICKET_TABLE
    ticket_table = warehouse.table(table_name)
    rejects_table = warehouse.table(TICKET_REJECTS)
    observation = Observation()
    metrics = map(F.expr, ["count(*) AS requests", *_RESPONSE_COUNTS])
    with cached(responses):
        failed = failed_requests(
            records.validate_ticket_responses(responses).observe(observation, *metrics)
        )
        staged_tickets, staged_rejects = run_concurrently(
            warehouse.spark,
            lambda: ticket_table.stage(deduplicate_tickets(responses, per_operator)),
            lambda: rejects_table.stage(failed.withColumn("run", F.lit(run))),
        )
    report = {
        **observation.get,
        "requests_failed": staged_rejects.row_count,
        "records_kept": staged_tickets.row_count,
    }
    report["records_removed"] = report["records_read"] - staged_tickets.row_count
    _publish_if_absent(rejects_table, staged_rejects, run, {})
    _publish_if_absent(ticket_table, staged_tickets, run, report)
    logger.info("%s: tickets appended: %s", run, report)
    return find_completed_stage(warehouse, table_name, run)


def open_rejects_before_retry(
    warehouse: Warehouse, run: str, retry_number: int
) -> DataFrame:
    """Return the rejects that were unresolved before a retry, even if it was interrupted."""
    table = warehouse.table(TICKET_REJECTS)
    return table.read_load(table.find(retry_label(run, retry_number - 1))).filter(
        F.col("run") == run
    )


def append_retried_tickets(
    responses: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    run: str,
    retry_number: int,
) -> StageResult:
    """Append tickets the run has not yet loaded, and remove recovered requests from the rejects.

    Writes each request's outcome to the retries table. Returns all of the run's tickets and its
    cumulative metrics.
    """
    label = retry_label(run, retry_number)
    request_key = schemas.TICKET_REQUEST_KEY
    previous = find_completed_stage(warehouse, table_name, run)
    extra_keys = ["operadora"] if table_name == OPERATOR_TICKET_TABLE else []
    ticket_key = [*extra_keys, *schemas.TICKET_KEY]
    validated = materialize(records.validate_ticket_responses(responses)).rows
    new_tickets = skew_join(
        _keep_first_tickets(validated, extra_keys),
        previous.rows.select(*ticket_key),
        ticket_key,
        "left_anti",
    )
    new_tickets = materialize(new_tickets)

    appended_counts = new_tickets.rows.select("request.*").groupBy(*request_key).count()
    outcomes = skew_join(validated, appended_counts, request_key, "left").selectExpr(
        *request_key,
        "failure IS NULL AS recovered",
        "if(failure IS NULL, response_id, NULL) AS response_id",
        "bigint(coalesce(record_count, 0)) AS records_read",
        "coalesce(count, 0) AS tickets_appended",
    )
    retry_log = outcomes.withColumns({"run": F.lit(run), "retry": F.lit(retry_number)})
    warehouse.table(TICKET_RETRIES).append(retry_log, label)

    rejects_table = warehouse.table(TICKET_REJECTS)
    if not rejects_table.find(label):
        retry_keys = validated.select(*request_key, F.lit(run).alias("run"))
        not_retried = skew_join(
            rejects_table.read(), retry_keys, retry_keys.columns, "left_anti"
        )
        unresolved = not_retried.unionByName(
            failed_requests(validated).withColumn("run", F.lit(run))
        )
        rejects_table.publish(
            rejects_table.stage(unresolved), label=label, replaces_table=True
        )

    recovered_count, records_read, skipped_count = validated.selectExpr(
        "count(record_count)", *_RESPONSE_COUNTS
    ).first()
    report = {**previous.report, "calls_open": skipped_count}
    report["requests_failed"] -= recovered_count
    report["records_read"] += records_read
    report["records_kept"] += new_tickets.row_count
    report["records_removed"] += records_read - new_tickets.row_count
    ticket_table = warehouse.table(table_name)
    ticket_table.publish(
        ticket_table.stage(new_tickets.rows.drop("request")), label=label, report=report
    )
    logger.info(
        "%s: %d requests recovered, %d tickets appended",
        label,
        recovered_count,
        new_tickets.row_count,
    )
    return find_completed_stage(warehouse, table_name, run)


def retry_outcomes(warehouse: Warehouse, run: str) -> DataFrame:
    """Aggregate outcomes across all retries for each request that a run rejected."""
    return (
        warehouse.read(TICKET_RETRIES)
        .filter(F.col("run") == run)
        .groupBy(*schemas.TICKET_REQUEST_KEY)
        .agg(
            F.expr("int(count(*)) AS retries"),
            F.expr("max(recovered) AS recovered"),
            F.expr("max(response_id) AS response_id"),
            F.expr("sum(records_read) AS records_read"),
            F.expr("sum(tickets_appended) AS tickets_appended"),
        )
    )


def append_departures(
    responses: DataFrame,
    routes: DataFrame,
    warehouse: Warehouse,
    run: str,
    strict: bool = False,
) -> StageResult:
    """Append deduplicated departures and quarantine invalid responses.

    With ``strict``, an invalid response raises ``QuarantineError`` before any departure is written.
    """
    departure_table = warehouse.table(DEPARTURE_TABLE)
    quarantine_table = warehouse.table(LOOKUP_QUARANTINE)
    previous_loads = list_run_loads(departure_table, run)
    label = retry_label(run, len(previous_loads))
    join_key = schemas.DEPARTURE_KEY
    with cached(records.validate_lookup_responses(responses)) as validated:
        attempted = validated.filter("response_id IS NOT NULL")
        rejects = records.rejected_lookup_responses(attempted).distinct()
        if strict and (reject_count := rejects.count()):
            raise QuarantineError(
                f"{run}: {reject_count} departure responses can't be loaded"
            )
        departures, rejects = deduplicate_departures(attempted), rejects.withColumn(
            "run", F.lit(run)
        )
        if previous_loads:
            departures = skew_join(
                departures,
                departure_table.read_load(*previous_loads).select(*join_key),
                join_key,
                "left_anti",
            )
            rejects = rejects.exceptAll(
                quarantine_table.read_load(*list_run_loads(quarantine_table, run))
            )
        staged_departures, staged_rejects, route_count, skipped_count = (
            run_concurrently(
                warehouse.spark,
                lambda: departure_table.stage(departures),
                lambda: quarantine_table.stage(rejects),
                routes.count,
                validated.filter("response_id IS NULL").count,
            )
        )
    report = {
        "pairs": route_count,
        "calls_open": skipped_count,
        "responses_quarantined": staged_rejects.row_count,
        "records_kept": staged_departures.row_count,
    }
    if previous_loads:
        for metric in ("responses_quarantined", "records_kept"):
            report[metric] += previous_loads[-1].report[metric]
    _publish_if_absent(quarantine_table, staged_rejects, label, {})
    _publish_if_absent(departure_table, staged_departures, label, report)
    logger.info("%s: departures appended: %s", label, report)
    return find_completed_stage(warehouse, DEPARTURE_TABLE, run)


def _publish_if_absent(
    table: Table, staged: Commit, label: str, report: Mapping[str, int]
) -> None:
    if not table.find(label):
        table.publish(staged, label=label, report=report)
