"""Streaming queries over dispute notifications."""

from __future__ import annotations

from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import (
    HOUR,
    MINUTE,
    epoch_micros,
    micros_between,
    floor_to_units,
)
from tripmart.operators.dedup import deduplicate_stream
from tripmart.plans.disputes.state import DECIDED, UNDECIDED
from tripmart.plans.mart import rows
from tripmart.schemas import DISPUTE_KEY
from tripmart.session import run_concurrently
from tripmart.sources.warehouse import Commit, Table
from tripmart.streaming.runner import Streams

LIVE_MART = "base_main_live"
LIVE_MART_QUARANTINE = "base_main_live_quarantine"
NEW_NOTIFICATIONS = "base_main_live_notifications"
SEATS_BY_ORDER = "base_main_live_seats"
LIVE_DISPUTES = "disputes_live"
EARLY_DISPUTES = "early_disputes"


def start_mart(webhooks: DataFrame, seats: DataFrame, streams: Streams) -> None:
    """Append rows to the anti-fraud mart as notifications arrive; ``seats`` is a static DataFrame.

    A notification produces new rows if and only if its values are new, so the stream deduplicates
    the narrow notifications and never has to read the wide output table.

    The first micro-batch of a run processes the backlog with a full scan of ``seats``. If more
    follow, seats are range-partitioned by order ID once, and each batch reads only the partitions
    containing its orders.
    """
    warehouse = streams.warehouse
    # Null out the ID and normalize the amount so that redeliveries become exact duplicates.
    # Notifications with malformed amounts are left unchanged so that each one is quarantined.
    is_malformed = rows.has_unreadable_amount()
    amount = (rows.disputed_amount() + 0.0).cast("string")
    normalized_columns = {
        "hook_id": F.when(is_malformed, F.col("hook_id")),
        "amount_disputed": F.when(is_malformed, F.col("amount_disputed")).otherwise(
            amount
        ),
    }
    deduplicated_df = deduplicate_stream(
        webhooks.filter("order_id IS NOT NULL").withColumns(normalized_columns)
    )
    batch_counter = count()

    @cache
    def get_partitioned_seats() -> Table:
        table = warehouse.table(SEATS_BY_ORDER)
        table.replace(seats, rows.order_range_partition_expr(warehouse.spark, "ord_id"))
        return table

    def process_batch(commit: Commit) -> None:
        # Joining the written batch, not the stream, lets the joins adapt to its size and skew.
        batch_df = warehouse.table(NEW_NOTIFICATIONS).read_load(commit)
        order_ids = batch_df.selectExpr("order_id AS ord_id")
        candidate_seats = (
            get_partitioned_seats().read_near(order_ids)
            if next(batch_counter)
            else seats
        )
        mart = warehouse.table(LIVE_MART)
        quarantine = warehouse.table(LIVE_MART_QUARANTINE)
        run_concurrently(
            warehouse.spark,
            lambda: mart.append(
                rows.mart_rows(candidate_seats, batch_df), commit.label
            ),
            lambda: quarantine.append(
                rows.unreadable_notifications(candidate_seats, batch_df), commit.label
            ),
        )

    streams.append(deduplicated_df, NEW_NOTIFICATIONS, then=process_batch)


def start_dispute_state(webhooks: DataFrame, streams: Streams) -> None:
    """Upsert each dispute's latest status and whether it was reopened after a decision."""

    def updated_at_if_status_in(statuses: tuple[str, ...]) -> Column:
        return F.when(F.col("status").isin(*statuses), F.col("updated_at"))

    state = (
        webhooks.filter("order_id IS NOT NULL")
        .groupBy(*DISPUTE_KEY)
        .agg(
            F.expr("max(struct(updated_at, hook_id, status)) AS latest"),
            F.expr("count(*) AS deliveries"),
            F.min(updated_at_if_status_in(DECIDED)).alias("decided_at"),
            F.max(updated_at_if_status_in(UNDECIDED)).alias("last_open_at"),
        )
        .selectExpr(
            *DISPUTE_KEY,
            *[f"latest.{name}" for name in ("hook_id", "status", "updated_at")],
            "deliveries",
            "decided_at",
            "coalesce(last_open_at > decided_at, false) AS was_reopened",
        )
    )
    streams.upsert(state, LIVE_DISPUTES, DISPUTE_KEY)


def start_early_disputes(
    seats: DataFrame, webhooks: DataFrame, streams: Streams, within_hours: int = 72
) -> None:
    """Emit disputes opened within ``within_hours`` of payment, whichever event arrives first.

    Both sides are deduplicated before the stream-stream join. The join key includes a time bucket
    as well as the order ID, so a heavily skewed order is spread across tasks.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return floor_to_units(epoch_micros(F.col(timestamp_col)), within_hours * HOUR)

    payments = seats.select("ord_id", "pay_created_at").dropna()
    disputes = webhooks.selectExpr("order_id AS ord_id", "dispute_created_at").dropna()
    dispute_bucket = time_bucket("dispute_created_at")
    joined_df = (
        deduplicate_stream(payments)
        .withColumn("period", time_bucket("pay_created_at"))
        .join(
            deduplicate_stream(disputes).withColumn(
                "period", F.explode(F.array(dispute_bucket - 1, dispute_bucket))
            ),
            ["ord_id", "period"],
        )
    )
    delay = micros_between(F.col("pay_created_at"), F.col("dispute_created_at"))
    minutes = floor_to_units(delay, MINUTE).cast("int").alias("minutes_to_dispute")
    early_disputes = joined_df.filter(delay.between(0, within_hours * HOUR))
    streams.append(
        early_disputes.select(*payments.columns, "dispute_created_at", minutes),
        EARLY_DISPUTES,
    )
