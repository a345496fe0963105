"""Response sources for ingestion: live operator APIs or replayed response logs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.errors import ParameterError
from tripmart.functions.dates import DayRange
from tripmart.operators.dedup import top_n_per_key, keep_first
from tripmart.operators.joins import skew_join
from tripmart.plans.ingest.records import RESPONSE_ORDER
from tripmart.session import run_concurrently
from tripmart.sources.scratch import materialize

TICKET_LOG = "ticket_responses"
LOOKUP_LOG = "availability_responses"
# Error codes for skipped calls. These calls are attempted again when the run is restarted.
NO_ADDRESS = "no_address"
NO_CREDENTIALS = "no_credentials"
CALL_SKIPPED = f"error IN ('{NO_ADDRESS}', '{NO_CREDENTIALS}')"

# Returns ``origem``, ``destino`` and the ``empresa_id`` of each carrier that serves the route.
RouteCarriers = Callable[[], DataFrame]


class ResponseSource(ABC):
    """Source of API responses. ``run`` labels the run, and ``days`` covers all requested dates."""

    @abstractmethod
    def ticket_answers(
        self, requests: DataFrame, days: DayRange, run: str
    ) -> DataFrame:
        """Return one row per request with the response log columns, null if it has no response."""

    @abstractmethod
    def lookup_answers(
        self,
        lookups: DataFrame,
        days: DayRange,
        run: str,
        fetch_date: date | None,
        carriers: RouteCarriers,
    ) -> DataFrame:
        """Return zero or more responses per lookup, using the response log schema.

        A null ``response_id`` marks a skipped call.
        """

    def for_retry(self, retry_number: int) -> ResponseSource:
        """Return the response source to use for the given retry."""
        return self

    def for_daily_runs(self, run_dates: DayRange) -> ResponseSource:
        """Return an equivalent source for these daily runs, possibly optimized for them."""
        return self


@dataclass(frozen=True)
class LoggedAnswers(ResponseSource):
    """Replays logged responses so that loads can be rerun without calling the APIs."""

    ticket_log: DataFrame
    lookup_log: DataFrame | None = None

    def ticket_answers(
        self, requests: DataFrame, days: DayRange, run: str = ""
    ) -> DataFrame:
        """Left join each request to its earliest logged response."""
        logged = self.ticket_log.filter(days.holds(F.col("trip_date")))
        responses = earliest_responses(logged.select(*schemas.TICKET_RESPONSES.names))
        return requests.join(responses, list(schemas.TICKET_REQUEST_KEY), "left")

    def lookup_answers(
        self,
        lookups: DataFrame,
        days: DayRange,
        run: str = "",
        fetch_date: date | None = None,
        carriers: RouteCarriers | None = None,
    ) -> DataFrame:
        """Return all logged responses to the lookups, optionally filtered by ``fetch_date``."""
        if self.lookup_log is None:
            raise ParameterError("departures can't be loaded without a log of lookups")
        logged = self.lookup_log.filter(days.holds(F.col("dia")))
        if fetch_date:
            logged = logged.filter(F.to_date("fetched_at") == fetch_date)
        return skew_join(logged, lookups, schemas.LOOKUP_KEY, "left_semi")

    def for_retry(self, retry_number: int) -> LoggedAnswers:
        """Return a source that replays each request's next distinct response, if any remain."""
        request_key = schemas.TICKET_REQUEST_KEY
        logged = self.ticket_log.select(*request_key, *RESPONSE_ORDER).distinct()
        ranked = top_n_per_key(
            logged, request_key, RESPONSE_ORDER, retry_number + 1, "turn"
        )
        retry_keys = ranked.filter(F.col("turn") == retry_number + 1).select(
            *request_key, "response_id"
        )
        return LoggedAnswers(
            self.ticket_log.join(retry_keys, retry_keys.columns, "left_semi"),
            self.lookup_log,
        )

    def for_daily_runs(self, run_dates: DayRange) -> LoggedAnswers:
        """Materialize the relevant log rows partitioned by day to avoid a full scan per run."""
        if self.lookup_log is None:
            return self
        tickets = self.ticket_log.filter(
            run_dates.shifted(-1).holds(F.col("trip_date"))
        )
        lookups = self.lookup_log.filter(run_dates.shifted(1).holds(F.col("dia")))
        ticket_log, lookup_log = run_concurrently(
            tickets.sparkSession,
            lambda: materialize(tickets, "trip_date").rows,
            lambda: materialize(
                lookups.filter("dia = to_date(fetched_at) + 1"), "dia"
            ).rows,
        )
        return LoggedAnswers(ticket_log, lookup_log)


def earliest_responses(ticket_log: DataFrame) -> DataFrame:
    """Return the earliest logged response for each request."""
    return keep_first(ticket_log, schemas.TICKET_REQUEST_KEY, RESPONSE_ORDER)
