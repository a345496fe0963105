"""Detect bursts of orders paid with the same card in quick succession.

Spark's session windows are unsuitable here: without a watermark they must output every session in
every micro-batch, they can't count distinct orders, and they keep all of a card's rows in one task.
Instead, payments and bursts are stored in tables partitioned by day, and each micro-batch
recomputes only the bursts affected by its payments.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import MINUTE, epoch_micros, floor_to_units
from tripmart.operators.joins import skew_join
from tripmart.schemas import CARD_KEY
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Commit, Table
from tripmart.streaming.runner import Streams

CARD_PAYMENTS = "card_payments"
CARD_BURSTS = "card_bursts"
_BURST_KEY = (*CARD_KEY, "burst_start")


def start_card_bursts(
    seats: DataFrame, streams: Streams, gap_minutes: int = 30
) -> None:
    """Incrementally maintain a table of bursts per card. A late payment can merge two bursts."""
    history = streams.warehouse.table(CARD_PAYMENTS)
    bursts = streams.warehouse.table(CARD_BURSTS)

    def update_bursts(commit: Commit) -> None:
        batch_df = history.read_load(commit)
        if not bursts.exists():
            bursts.append(
                detect_card_bursts(batch_df, gap_minutes),
                commit.label,
                _epoch_day_sql("burst_start"),
            )
        elif not bursts.find(commit.label):
            burst_payments, days = _find_affected_bursts(batch_df, history, gap_minutes)
            # Bursts only grow or merge, so every stale burst starts at one of these payments.
            stale_keys = burst_payments.selectExpr(
                *CARD_KEY, "pay_created_at AS burst_start"
            ).distinct()
            unchanged = skew_join(
                bursts.read_parts(days), stale_keys, _BURST_KEY, "left_anti"
            )
            staged = bursts.stage(
                unchanged.unionByName(_aggregate_bursts(burst_payments)),
                bursts.layout(),
            )
            bursts.publish(
                staged, label=commit.label, replaces_partitions=list(map(str, days))
            )

    paid_seats = seats.dropna(subset=[*CARD_KEY, "pay_created_at"])
    payments = paid_seats.select(*CARD_KEY, "pay_created_at", "ord_id", "cus_id")
    streams.append(
        payments, CARD_PAYMENTS, update_bursts, _epoch_day_sql("pay_created_at")
    )


def detect_card_bursts(payments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return each card's multi-order payment sessions, split at gaps over ``gap_minutes``."""
    return _aggregate_bursts(_sessionize_payments(payments, gap_minutes))


def _epoch_day_sql(timestamp_expr: str) -> str:
    return f"unix_date(to_date({timestamp_expr}))"


def _collect_days_within(payments: DataFrame, minutes: int) -> set[int]:
    first_day, last_day = (
        _epoch_day_sql(f"pay_created_at {sign} INTERVAL {minutes} MINUTES")
        for sign in "-+"
    )
    day_ranges = payments.selectExpr(first_day, last_day).distinct().collect()
    return {day for start, end in day_ranges for day in range(start, end + 1)}


def _find_affected_bursts(
    batch_df: DataFrame, history: Table, gap_minutes: int
) -> tuple[DataFrame, set[int]]:
    """Return all payments in bursts containing a new payment, and the day partitions scanned.

    The scan range expands exponentially while any such burst is within the gap of an unscanned day.
    """
    cards = batch_df.select(*CARD_KEY).distinct()
    payment_keys = batch_df.select(*CARD_KEY, "pay_created_at").distinct()
    days = _collect_days_within(batch_df, gap_minutes)
    for iteration in count():
        candidates = skew_join(history.read_parts(days), cards, CARD_KEY, "left_semi")
        burst_payments = materialize(_sessionize_payments(candidates, gap_minutes)).rows
        affected_keys = skew_join(
            burst_payments, payment_keys, payment_keys.columns, "left_semi"
        ).select(*_BURST_KEY)
        burst_payments = materialize(
            skew_join(burst_payments, affected_keys.distinct(), _BURST_KEY, "left_semi")
        ).rows
        if _collect_days_within(burst_payments, gap_minutes) <= days:
            return burst_payments, days
        days |= _collect_days_within(
            burst_payments, gap_minutes + 24 * 60 * 2**iteration
        )


def _sessionize_payments(payments: DataFrame, gap_minutes: int) -> DataFrame:
    """Tag each payment with its burst's start time and ``several_orders`` flag.

    Payments in the same gap-sized time bucket always share a burst, so the window functions run
    over buckets. With the default gap, even the busiest card has at most 48 buckets per day.
    """
    bucket = floor_to_units(epoch_micros(F.col("pay_created_at")), gap_minutes * MINUTE)
    bucketed_payments = payments.withColumn("slot", bucket)
    card_window = Window.partitionBy(*CARD_KEY).orderBy("slot")
    burst_start_sql = (
        f"if(opens <= previous + INTERVAL {gap_minutes} MINUTES, NULL, opens)"
    )
    burst_window = Window.partitionBy(*_BURST_KEY)
    has_multiple_orders = F.min("least_order").over(burst_window) < F.max(
        "greatest_order"
    ).over(burst_window)
    buckets = (
        bucketed_payments.groupBy(*CARD_KEY, "slot")
        .agg(
            F.expr("min(pay_created_at) AS opens"),
            F.expr("max(pay_created_at) AS closes"),
            F.expr("min(ord_id) AS least_order"),
            F.expr("max(ord_id) AS greatest_order"),
        )
        .withColumn("previous", F.lag("closes").over(card_window))
        .withColumn("burst_start", F.max(F.expr(burst_start_sql)).over(card_window))
        .select(*_BURST_KEY, "slot", has_multiple_orders.alias("several_orders"))
    )
    return skew_join(bucketed_payments, buckets, [*CARD_KEY, "slot"])


def _aggregate_bursts(burst_payments: DataFrame) -> DataFrame:
    return (
        burst_payments.filter("several_orders")
        .groupBy(*_BURST_KEY)
        .agg(
            F.expr("max(pay_created_at) AS burst_end"),
            F.expr("count(DISTINCT ord_id) AS orders"),
            F.expr("count(DISTINCT cus_id) AS accounts"),
        )
    )
