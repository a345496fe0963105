"""Upsert fetched records into the warehouse tables, keeping the latest version of each row.

The target is the same table that loads append to and reports read. The first merge overwrites it
in full. Later merges are incremental: they parse only new log entries and write only those rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import upsert_rows, skew_join
from tripmart.plans.history.repair import placeholders_to_null
from tripmart.plans.ingest import records
from tripmart.plans.ingest.stages import DEPARTURE_TABLE, TICKET_TABLE
from tripmart.session import run_concurrently
from tripmart.sources.scratch import cached, materialize
from tripmart.sources.warehouse import Commit, Warehouse

logger = logging.getLogger(__name__)

MERGE_QUARANTINE = "disponibilidade_rota_merge_quarantine"
_ACTION_COUNTS = [
    f"count(if(merge_action = '{action}', 1, NULL)) AS {action}"
    for action in ("inserted", "updated", "kept")
]


def merge_tickets(
    existing: DataFrame, ticket_log: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the logged tickets, including late corrections, into the warehouse's ticket table.

    If the table is missing, it is initialized from ``existing``. Returns the merged table with
    each row's ``merge_action``.
    """
    merge = _Merge(warehouse, TICKET_TABLE, ticket_log)
    fetched = records.ticket_records(merge.due, keep=records.RESPONSE_ORDER)
    latest = keep_first(fetched, schemas.TICKET_KEY, records.latest_record_order())
    updates = materialize(latest.select(*schemas.TICKETS.names)).rows
    existing = placeholders_to_null(
        merge.stored_or(existing).select(*schemas.TICKETS.names)
    )
    return merge.publish(existing, updates, schemas.TICKET_KEY)


def merge_departures(
    existing: DataFrame, lookup_log: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the latest price, class and seat availability into the warehouse's departure table.

    If the table is missing, it is initialized from ``existing``. Rejected responses are
    quarantined. Returns the merged table with each row's ``merge_action``, and with ``fetched_at``
    for the upserted rows.
    """
    merge = _Merge(warehouse, DEPARTURE_TABLE, lookup_log)
    with cached(records.validate_lookup_responses(merge.due)) as validated:
        fetched = records.departure_records(validated, keep=records.RESPONSE_ORDER)
        latest = keep_first(
            fetched, schemas.DEPARTURE_KEY, records.latest_record_order()
        )
        rejected = records.rejected_lookup_responses(validated).distinct()
        updates, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                latest.select(*schemas.DEPARTURES.names, "fetched_at")
            ).rows,
            lambda: warehouse.table(MERGE_QUARANTINE).upsert(rejected, ["response_id"]),
        )
    existing = merge.stored_or(existing).select(*schemas.DEPARTURES.names)
    return merge.publish(existing, updates, schemas.DEPARTURE_KEY)


class _Merge:
    """A single merge of a response log into a table. ``due`` holds the responses to parse."""

    def __init__(self, warehouse: Warehouse, name: str, response_log: DataFrame):
        self._table = warehouse.table(name)
        self._merged_ids = warehouse.table(f"{name}_merged_responses")
        # Optimistic concurrency: an overwrite at this version fails if a load appends first.
        self._version = self._table.next_number()
        self._is_first = not self._merged_ids.exists()
        self._new = self.due = response_log
        if not self._is_first:
            ids = response_log.select(*records.RESPONSE_ORDER)
            unmerged = skew_join(
                ids, self._merged_ids.read(), ["response_id"], "left_anti"
            )
            self._new = materialize(unmerged).rows
            # Reprocess from the oldest unmerged response so late data cannot overwrite newer rows.
            [watermark] = self._new.selectExpr("string(min(fetched_at))").first()
            self.due = response_log.filter(
                F.col("fetched_at") >= F.lit(watermark).cast("timestamp_ntz")
            )

    def stored_or(self, initial_rows: DataFrame) -> DataFrame:
        return self._table.read() if self._table.exists() else initial_rows

    def publish(
        self, existing: DataFrame, updates: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        merged = upsert_rows(existing, updates, key, "merge_action")

        def overwrite_table() -> Commit:
            observation = Observation()
            observed = merged.observe(observation, *map(F.expr, _ACTION_COUNTS))
            staged = self._table.stage(observed.select(*existing.columns))
            return self._table.publish(
                staged,
                number=self._version,
                replaces_table=True,
                report=observation.get,
            )

        def upsert_changes() -> Commit:
            action_counts = merged.selectExpr(*_ACTION_COUNTS).first().asDict()
            return self._table.upsert(
                updates.select(*existing.columns), key, report=action_counts
            )

        commit, staged_ids = run_concurrently(
            existing.sparkSession,
            overwrite_table if self._is_first else upsert_changes,
            lambda: self._merged_ids.stage(self._new.select("response_id")),
        )
        self._merged_ids.publish(staged_ids)
        logger.info("merged: %s", commit.report)
        return merged
