"""Link cancellations and exchanges to their original transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graphs import follow_pointers
from tripmart.operators.joins import skew_join
from tripmart.plans.history.repair import placeholders_to_null
from tripmart.plans.sales.tickets import CANCELLED, SOLD, fare, original_id


def match_cancellations(tickets_df: DataFrame) -> DataFrame:
    """Reconcile each cancellation's refund with the fare of the original sale."""
    cleaned_df = placeholders_to_null(tickets_df).filter("transacaoid IS NOT NULL")
    cancellations_df = (
        cleaned_df.filter(CANCELLED)
        .groupBy("transacaoid")
        .agg(F.min(original_id()).alias("original_id"), F.max(fare()).alias("refund"))
    )
    sales_df = (
        cleaned_df.filter(SOLD)
        .groupBy(F.expr("transacaoid AS original_id"))
        .agg(F.max(fare()).alias("original_fare"), F.expr("true AS found"))
    )
    return skew_join(cancellations_df, sales_df, ["original_id"], "left").selectExpr(
        *cancellations_df.columns,
        "original_fare",
        """CASE WHEN found IS NULL THEN 'no_original'
                WHEN refund = original_fare THEN 'same_fare'
                WHEN refund <> original_fare THEN 'other_fare'
                ELSE 'unknown_fare' END AS verdict""",
    )


def exchange_chains(tickets_df: DataFrame) -> DataFrame:
    """Trace each transaction through exchanges and cancellations to its root transaction."""
    transactions_df = (
        placeholders_to_null(tickets_df)
        .filter("transacaoid IS NOT NULL")
        .groupBy(F.expr("transacaoid AS node"))
        .agg(F.min(original_id()).alias("pointer"))
    )
    return follow_pointers(transactions_df).selectExpr(
        "node AS transacaoid",
        "last AS root_id",
        "int(depth) AS depth",
        "ending AS chain_state",
    )
