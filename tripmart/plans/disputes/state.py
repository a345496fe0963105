"""Derive dispute state, history and outcomes from webhooks that may be duplicated or late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import DayRange, parse_date_param, date_sequence
from tripmart.functions.numbers import parse_money
from tripmart.operators.dedup import keep_first
from tripmart.operators.ordered import totals_with_median, with_previous
from tripmart.operators.running import after, before, with_running_aggregates
from tripmart.schemas import DISPUTE_KEY, NOTIFICATIONS

# Provider status groups: awaiting the seller's reply, all undecided, and decided.
AWAITING_REPLY = ("aberta", "aguardando_resposta")
UNDECIDED = (*AWAITING_REPLY, "em_analise")
WON, LOST = "ganha", "perdida"
DECIDED = (WON, LOST, "cancelada")

_URGENT_WITHIN_DAYS = 2


def latest_notifications(webhooks: DataFrame) -> DataFrame:
    """Return each dispute's latest webhook by event time, with an exact decimal ``amount``."""
    newest_first = [F.desc_nulls_last("updated_at"), F.desc("hook_id")]
    latest = keep_first(
        webhooks.filter("order_id IS NOT NULL"), DISPUTE_KEY, newest_first
    )
    return latest.withColumn("amount", parse_money(F.col("amount_disputed")))


def current_state(webhooks: DataFrame) -> DataFrame:
    """Return one row per dispute with its latest values and its delivery and version counts."""
    versions = (
        webhooks.filter("order_id IS NOT NULL")
        .groupBy(*[name for name in NOTIFICATIONS.names if name != "hook_id"])
        .agg(F.expr("max(hook_id) AS hook_id"), F.expr("count(*) AS deliveries"))
    )
    state_cols = ["hook_id", "kind", "status", "reason", "reply_by_date"]
    disputes = versions.groupBy(*DISPUTE_KEY).agg(
        F.max(F.struct("updated_at", *state_cols, "amount_disputed")).alias("latest"),
        F.expr("min(received_date) AS first_received"),
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("count(*) AS versions"),
    )
    return disputes.select(
        *DISPUTE_KEY,
        *[f"latest.{name}" for name in (*state_cols, "updated_at")],
        parse_money(F.col("latest.amount_disputed")).alias("amount"),
        "first_received",
        "deliveries",
        "versions",
    )


def status_history(webhooks: DataFrame) -> DataFrame:
    """Build each dispute's SCD Type 2 status history, with contiguous, non-overlapping periods."""
    sort_cols = ["updated_at", "hook_id"]
    valid_webhooks = webhooks.dropna(subset=["order_id", "status", "updated_at"])
    status_events = with_running_aggregates(
        valid_webhooks.select(*DISPUTE_KEY, *sort_cols, "status"),
        DISPUTE_KEY,
        sort_cols,
        previous=before(F.max, F.struct(*sort_cols, "status")),
        later=after(F.sum, F.lit(1)),
    )
    transitions = status_events.filter("previous.status IS DISTINCT FROM status").drop(
        "previous"
    )
    periods = with_running_aggregates(
        transitions,
        DISPUTE_KEY,
        sort_cols,
        earlier_periods=before(F.sum, F.lit(1)),
        valid_to=after(F.min, "updated_at"),
        later_than_next=after(F.max, "later"),
    )
    return periods.selectExpr(
        *DISPUTE_KEY,
        "CAST(earlier_periods + 1 AS int) AS period_no",
        "status",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "later - coalesce(later_than_next, -1) AS deliveries",
    )


def daily_exposure(webhooks: DataFrame, days: DayRange) -> DataFrame:
    """Compute the count and total amount of open disputes as of the end of each day.

    Each webhook contributes its delta from the dispute's previous webhook, which avoids exploding
    each dispute into one row per open day.
    """
    sort_cols = ["updated_at", "hook_id"]
    is_open = F.when(F.col("status").isin(*UNDECIDED), 1).otherwise(0)
    open_amount = is_open * F.coalesce(parse_money(F.col("amount_disputed")), F.lit(0))
    valid_webhooks = webhooks.dropna(
        subset=["order_id", "status", "updated_at"]
    ).select(
        *DISPUTE_KEY,
        *sort_cols,
        is_open.alias("is_open"),
        open_amount.alias("at_stake"),
    )
    daily_deltas = (
        with_previous(valid_webhooks, DISPUTE_KEY, sort_cols, ["is_open", "at_stake"])
        .groupBy(F.to_date("updated_at").alias("changed_on"))
        .agg(
            F.expr("sum(is_open - coalesce(previous.is_open, 0)) AS disputes"),
            F.expr("sum(at_stake - coalesce(previous.at_stake, 0)) AS amount"),
        )
    )
    effective_dates = date_sequence(
        F.greatest("changed_on", F.lit(days.first)), F.lit(days.last)
    )
    # Seed with a zero delta so that days before the first webhook still get a row.
    zero_delta = webhooks.sparkSession.range(1).select(
        F.lit(days.first), F.lit(0), F.lit(0)
    )
    return (
        daily_deltas.union(zero_delta)
        .withColumn("day", F.explode(effective_dates))
        .groupBy("day")
        .agg(
            F.expr("sum(disputes) AS open_disputes"),
            F.expr("CAST(sum(amount) AS decimal(28,2)) AS open_amount"),
        )
    )


def outcomes(webhooks: DataFrame) -> DataFrame:
    """Compute win rate, amount lost and median days to decision by dispute kind and reason."""
    is_won = F.col("status") == WON
    is_lost = F.col("status") == LOST
    decision_days = F.when(
        is_won | is_lost, F.datediff(F.to_date("updated_at"), "received_date")
    )
    totals = totals_with_median(
        latest_notifications(webhooks).withColumn("days", decision_days),
        ["kind", "reason"],
        "days",
        disputes=F.count("*"),
        won=F.count_if(is_won),
        lost=F.count_if(is_lost),
        amount_lost=F.sum(F.when(is_lost, F.col("amount"))),
    )
    return totals.selectExpr(
        "kind",
        "reason",
        "disputes",
        "won",
        "lost",
        "try_divide(won, won + lost) AS win_rate",
        "CAST(coalesce(amount_lost, 0) AS decimal(28,2)) AS amount_lost",
        "median AS median_days",
    )


def reply_queue(webhooks: DataFrame, today: date | str) -> DataFrame:
    """Rank the disputes awaiting a reply by deadline and amount, with overdue disputes last."""
    awaiting_reply = (
        latest_notifications(webhooks)
        .filter(F.col("status").isin(*AWAITING_REPLY))
        .select(*DISPUTE_KEY, "reply_by_date", "amount")
        .withColumn(
            "days_left", F.datediff("reply_by_date", F.lit(parse_date_param(today)))
        )
    )
    sort_exprs = [
        "coalesce(days_left < 0, false)",
        *("reply_by_date IS NULL", "reply_by_date"),
        *("amount IS NULL", "-amount"),
        "order_id",
        *("dispute_created_at IS NULL", "dispute_created_at"),
    ]
    queue = with_running_aggregates(
        awaiting_reply, [], [*map(F.expr, sort_exprs)], ahead=before(F.sum, F.lit(1))
    )
    return queue.selectExpr(
        *awaiting_reply.columns,
        f"""CASE WHEN days_left IS NULL THEN 'no_deadline'
                 WHEN days_left < 0 THEN 'overdue'
                 WHEN days_left <= {_URGENT_WITHIN_DAYS} THEN 'urgent'
                 ELSE 'normal' END AS urgency""",
        "ahead + 1 AS queue_position",
    )
