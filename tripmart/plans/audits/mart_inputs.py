"""Data quality checks on the two source tables of the anti-fraud mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.selective import key_list, rows_listed
from tripmart.plans.mart.rows import distinct_notifications


def reconcile_join(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Report whether each disputed order reaches the mart and how seat fan-out inflates its amount.

    Mart row counts are products of per-order counts, which avoids running the many-to-many join.
    """
    notification_counts = webhooks.groupBy(F.expr("order_id AS ord_id")).agg(
        F.expr("count(*) AS notifications")
    )
    dispute_stats = (
        distinct_notifications(webhooks)
        .groupBy("ord_id")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("sum(valor_do_cbk) AS amount"),
            F.expr("max(valor_do_cbk) AS largest"),
        )
    )
    seat_counts = (
        rows_listed(seats, "ord_id", key_list(webhooks, "order_id"))
        .groupBy(*seats.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("ord_id")
        .agg(F.expr("sum(copies) AS ticket_rows"), F.expr("count(*) AS distinct_seats"))
    )
    joined = notification_counts.join(dispute_stats, "ord_id", "left").join(
        seat_counts, "ord_id", "left"
    )
    return joined.fillna(0, ["ticket_rows"]).selectExpr(
        "ord_id AS order_id",
        """CASE WHEN ord_id IS NULL THEN 'no_order_id'
                WHEN ticket_rows = 0 THEN 'unknown_order'
                ELSE 'matched' END AS verdict""",
        "notifications",
        "ticket_rows",
        "notifications * ticket_rows AS joined_rows",
        "coalesce(versions * distinct_seats, 0) AS mart_rows",
        "amount * distinct_seats AS mart_amount",
        "if(ticket_rows > 0, largest, NULL) AS largest_amount",
    )


def profile_columns(seats: DataFrame) -> DataFrame:
    """Profile each column: nulls, cardinality, mode count, within-order variation, max length."""
    column_names = seats.columns
    string_casts = ", ".join(f"CAST(`{name}` AS string)" for name in column_names)
    value_stats = (
        seats.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("position")
        .agg(
            F.expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(if(value IS NULL, 0, copies)) AS top_value_rows"),
            F.expr("max(length(value)) AS longest"),
        )
    )
    variation_flags = [
        F.expr(f"min(`{name}`) <> max(`{name}`) AS varies_{i}")
        for i, name in enumerate(column_names)
    ]
    column_structs = ", ".join(
        f"struct({i} AS position, '{name}' AS column_name, {dtype == 'string'} AS is_text, "
        f"count_if(varies_{i}) AS varying_orders)"
        for i, (name, dtype) in enumerate(seats.dtypes)
    )
    variation_stats = (
        seats.groupBy("ord_id")
        .agg(*variation_flags)
        .selectExpr(f"inline(array({column_structs}))")
    )
    count_cols = ["null_rows", "distinct_values", "top_value_rows", "varying_orders"]
    profile = variation_stats.join(value_stats, "position", "left").fillna(
        0, count_cols
    )
    return profile.selectExpr(
        "column_name", *count_cols, "if(is_text, longest, NULL) AS longest"
    )
