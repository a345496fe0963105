"""Fetch responses from the operator APIs, logging every attempt before it is parsed."""

from __future__ import annotations

import dataclasses
import logging
import math
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import accumulate
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.errors import ParameterError
from tripmart.functions.dates import DayRange
from tripmart.functions.json_records import json_object
from tripmart.functions.text import lookup_value
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import skew_join
from tripmart.plans.ingest import records
from tripmart.plans.ingest import requests as planning
from tripmart.plans.ingest.answers import (
    LOOKUP_LOG,
    NO_ADDRESS,
    NO_CREDENTIALS,
    TICKET_LOG,
    ResponseSource,
    RouteCarriers,
    earliest_responses,
)
from tripmart.session import run_concurrently
from tripmart.sources.api import RECORDED, ApiClient
from tripmart.sources.scratch import materialize, temporary_scratch
from tripmart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

_CALL_KEYS = ("operadora", "url", "request_body")
# Each operator gets its own thread on the driver.
_MAX_OPERATORS = 1000


@dataclass(frozen=True)
class Recording:
    """Recorded responses that replace network calls. Lookups are limited to one fetch date."""

    ticket_log: DataFrame
    lookup_log: DataFrame
    looked_up_on: date

    def attach(self, calls: DataFrame, log_name: str) -> DataFrame:
        """Left join each call to its earliest recorded response."""
        if log_name == TICKET_LOG:
            join_key = schemas.TICKET_REQUEST_KEY
            responses = earliest_responses(self.ticket_log)
        else:
            join_key = schemas.LOOKUP_KEY
            daily_log = self.lookup_log.filter(
                F.to_date("fetched_at") == self.looked_up_on
            )
            earliest = keep_first(daily_log, join_key, records.RESPONSE_ORDER)
            responses = earliest.withColumn("status_code", F.lit(200))
        recorded = responses.select(
            *join_key, F.struct("status_code", "body").alias(RECORDED)
        )
        return skew_join(calls, recorded, join_key, "left")


@dataclass
class LiveAnswers(ResponseSource):
    """Calls the APIs configured in ``hosts`` and ``interfaces``, logging to the warehouse.

    A run makes only the calls it has not already logged. Each operator's calls are processed
    independently and logged in batches of about ``calls_per_part``, so a restart or executor loss
    repeats at most one batch per operator. Calls without a URL or credentials are reported and
    remain pending.

    Operators with no configured rate limit default to the limit in the client's policy.
    """

    client: ApiClient
    hosts: DataFrame
    interfaces: DataFrame
    warehouse: Warehouse
    recording: Recording | None = None
    calls_per_part: int = 50_000
    _publishing: Lock = field(default_factory=Lock, init=False, repr=False)

    def ticket_answers(
        self, requests: DataFrame, days: DayRange, run: str
    ) -> DataFrame:
        """Call the ticket API and return the last attempt for each request."""
        calls = planning.ticket_calls(requests, self.hosts)
        responses = _join_last_attempts(calls, self._logged(TICKET_LOG, calls, run))
        return responses.select(
            *dict.fromkeys([*requests.columns, *schemas.TICKET_RESPONSES.names])
        )

    def lookup_answers(
        self,
        lookups: DataFrame,
        days: DayRange,
        run: str,
        fetch_date: date | None,
        carriers: RouteCarriers,
    ) -> DataFrame:
        """Return one response per lookup and operator on its route; failures have a null body."""
        route_operators = (
            planning.with_operator(carriers(), self.hosts).drop("empresa_id").distinct()
        )
        calls = self._lookup_calls(
            skew_join(lookups, route_operators, schemas.ROUTE_KEY, "left")
        )
        responses = _join_last_attempts(calls, self._logged(LOOKUP_LOG, calls, run))
        responses = responses.withColumn(
            "body", F.expr(f"if({records.IS_HTTP_OK}, body, NULL)")
        )
        return responses.select(*schemas.LOOKUP_RESPONSES.names)

    def fetch(
        self,
        departures: DataFrame,
        ticket_days: DayRange,
        departure_days: DayRange,
        run: str = "fetch",
    ) -> tuple[DataFrame, DataFrame]:
        """Populate only the two response logs and return this run's rows from each.

        Fetches tickets for every carrier's services, then each operator's departures for the
        routes in its tickets. The logs feed later loads, merges and audits. Use a different
        ``run`` label to refetch the same days.
        """
        requests = planning.ticket_requests(
            planning.carrier_services(departures), ticket_days
        )
        ticket_attempts = self._logged(
            TICKET_LOG, planning.ticket_calls(requests, self.hosts), run
        )
        responses = ticket_attempts.filter(ticket_days.holds(F.col("trip_date")))
        tickets = records.raw_ticket_records(
            responses, schemas.ROUTE_KEY, keep=["operadora"]
        )
        routes = tickets.select("operadora", *schemas.ROUTE_KEY).dropna().distinct()
        lookups = self._lookup_calls(planning.route_lookups(routes, departure_days))
        return ticket_attempts, self._logged(LOOKUP_LOG, lookups, run)

    def _lookup_calls(self, lookups: DataFrame) -> DataFrame:
        endpoints = self.interfaces.selectExpr(
            "operadora", "lookup_url AS url"
        ).distinct()
        body = json_object(
            origem=F.col("origem"), destino=F.col("destino"), data=F.col("dia")
        )
        return skew_join(lookups, endpoints, ["operadora"], "left").withColumn(
            "request_body", body
        )

    def _logged(self, log_name: str, calls: DataFrame, run: str) -> DataFrame:
        """Execute the calls not yet logged for this run, and return all of the run's attempts."""
        log_table = self.warehouse.table(log_name)
        is_current_run = F.col("run") == run
        if not log_table.exists():
            log_table.append(_fetch_attempts(self.client, calls.limit(0), "", run))
        logged_keys = log_table.read().filter(is_current_run).select(*_CALL_KEYS)
        with temporary_scratch(self.warehouse.spark):
            pending = materialize(
                skew_join(calls, logged_keys, _CALL_KEYS, "left_anti")
            )
            calls_with_url = pending.rows.filter("url IS NOT NULL")
            if self.recording:
                calls_with_url = self.recording.attach(calls_with_url, log_name)
            executed_count = self._make(calls_with_url, log_table, run)
        if skipped_count := pending.row_count - executed_count:
            logger.warning(
                "%s: %d calls lack an address or credentials", run, skipped_count
            )
        return log_table.read().filter(is_current_run)

    def _make(self, calls: DataFrame, log_table: Table, run: str) -> int:
        """Execute calls concurrently across operators and return the number executed."""
        rate_limits = self.interfaces.filter("calls_per_second > 0").groupBy(
            "operadora"
        )
        call_counts = calls.groupBy("operadora").count()
        workloads = call_counts.join(
            rate_limits.min("calls_per_second"), "operadora", "left"
        )
        if len(operators := workloads.take(_MAX_OPERATORS + 1)) > _MAX_OPERATORS:
            raise ParameterError(
                f"the settings list more than {_MAX_OPERATORS} operators"
            )
        if not operators:
            return 0
        batch_counts = {
            name: math.ceil(size / self.calls_per_part) for name, size, _ in operators
        }
        offsets = dict(zip(batch_counts, accumulate(batch_counts.values(), initial=0)))
        bucket = F.pmod(F.hash(*_CALL_KEYS), lookup_value(batch_counts, "operadora"))
        batch_id_col = (lookup_value(offsets, "operadora") + bucket).cast("int")
        partitioned_calls = materialize(
            calls.withColumn("part", batch_id_col), "part"
        ).rows

        def execute_operator_calls(operator: str, limit: int | None) -> int:
            policy = self.client.policy
            policy = dataclasses.replace(
                policy, calls_per_second=limit or policy.calls_per_second
            )
            client = dataclasses.replace(self.client, policy=policy)
            executed_count = 0
            for batch_id in range(
                offsets[operator], offsets[operator] + batch_counts[operator]
            ):
                batch = partitioned_calls.filter(F.col("part") == batch_id).drop("part")
                staged = log_table.stage(_fetch_attempts(client, batch, operator, run))
                with self._publishing:
                    load = log_table.publish(staged, number=log_table.next_number())
                executed_count += (
                    log_table.read_load(load).filter("attempt = 1").count()
                )
            return executed_count

        tasks = [
            partial(execute_operator_calls, operator, limit)
            for operator, _, limit in operators
        ]
        return sum(run_concurrently(self.warehouse.spark, *tasks))


def _fetch_attempts(
    client: ApiClient, calls: DataFrame, operator: str, run: str
) -> DataFrame:
    id_columns = {
        "run": F.lit(run),
        "response_id": F.xxhash64(F.lit(run), *_CALL_KEYS, "attempt"),
    }
    attempts = client.call(calls, [operator]).withColumns(id_columns)
    return attempts.select(*sorted(attempts.columns))


def _join_last_attempts(calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Left join each call to its last attempt; for skipped calls, ``error`` gives the reason."""
    latest = keep_first(attempts, _CALL_KEYS, [F.desc("attempt")])
    responses = skew_join(
        calls, latest.drop(*set(calls.columns) - set(_CALL_KEYS)), _CALL_KEYS, "left"
    )
    error = f"""CASE WHEN attempt IS NOT NULL THEN error
        WHEN url IS NULL THEN '{NO_ADDRESS}' ELSE '{NO_CREDENTIALS}' END"""
    return responses.withColumn("error", F.expr(error))
