"""Predict dispute win probabilities to help prioritize responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_date_param, start_of_day
from tripmart.operators.joins import skew_join
from tripmart.operators.selective import key_list, rows_listed
from tripmart.plans.disputes.state import LOST, WON
from tripmart.plans.mart.rows import disputed_amount
from tripmart.plans.models import classifier
from tripmart.plans.models.features import (
    BANDS,
    CATEGORIES,
    log2_bucket,
    order_features,
)
from tripmart.schemas import DISPUTE_KEY
from tripmart.sources.scratch import materialize

_FEATURES = ["kind", "reason", "amount", *CATEGORIES, *BANDS]
# There are far fewer disputes than orders, so this model uses stronger regularization.
_PENALTY = 0.1


def predict_win_probabilities(
    seats: DataFrame, webhooks: DataFrame, cutoff: date | str
) -> DataFrame:
    """Train on resolved disputes created before ``cutoff`` and score all created on or after it.

    Features come only from a dispute's first notification and its order.
    """
    disputes = (
        webhooks.dropna(subset=list(DISPUTE_KEY))
        .groupBy(*DISPUTE_KEY)
        .agg(
            F.expr(
                "min(struct(updated_at, hook_id, kind, reason, amount_disputed)) AS first"
            ),
            F.expr("max(struct(updated_at, hook_id, status)).status AS outcome"),
        )
        .selectExpr(
            "order_id AS ord_id",
            "dispute_created_at",
            *[f"first.{name}" for name in ("kind", "reason", "amount_disputed")],
            f"CASE outcome WHEN '{WON}' THEN true WHEN '{LOST}' THEN false END AS won",
        )
        .withColumn("amount", log2_bucket(disputed_amount()).cast("string"))
    )
    features = order_features(
        rows_listed(seats, "ord_id", key_list(webhooks, "order_id"))
    )
    enriched = skew_join(disputes, features, ["ord_id"], "left").fillna(
        "unknown", _FEATURES
    )
    dataset = materialize(enriched).rows
    is_before_cutoff = F.col("dispute_created_at") < start_of_day(
        F.lit(parse_date_param(cutoff))
    )
    training_data = dataset.filter(
        is_before_cutoff & F.isnotnull("won")
    ).withColumnRenamed("won", "label")
    model = classifier.train(training_data, _FEATURES, _PENALTY)
    return (
        dataset.filter(~is_before_cutoff)
        .withColumn("win_chance", model.chance())
        .selectExpr("ord_id AS order_id", "dispute_created_at", "win_chance", "won")
    )
