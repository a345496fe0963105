"""Predict an order's dispute risk from features available at payment time."""

from __future__ import annotations

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import MissingTableError
from tripmart.functions.dates import parse_date_param, start_of_day
from tripmart.plans.disputes.orders import with_disputes
from tripmart.plans.models.classifier import Scorecard, area_under_roc, train
from tripmart.plans.models.features import (
    BANDS,
    CATEGORIES,
    log2_bucket,
    order_features,
)
from tripmart.sources.paths import SharedPath
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RISK_TABLE = "order_risk"
# Nearly all of an order's disputes arrive within this many days of payment.
_MATURE_DAYS = 63


def train_and_score(
    seats: DataFrame, webhooks: DataFrame, cutoff: date | str, warehouse: Warehouse
) -> DataFrame:
    """Train on data before ``cutoff`` and publish risk scores for orders paid on or after it.

    The model is saved in the warehouse. The commit metadata for the scores records the model name
    and its ROC AUC on the scored orders.
    """
    cutoff = parse_date_param(cutoff)
    features = materialize(order_features(seats)).rows
    model = train_risk_model(features, webhooks, cutoff)
    holdout = features.filter(F.col("paid_at") >= start_of_day(F.lit(cutoff)))
    scores = with_disputes(_score(model, holdout), webhooks).select(
        "ord_id", "risk", "was_disputed"
    )
    table = warehouse.table(RISK_TABLE)
    model_name = f"order-risk-{cutoff}-{uuid4().hex[:12]}"
    _model_file(warehouse, model_name).create_text(model.to_json())
    staged = table.stage(scores)
    auc = area_under_roc(table.read_load(staged), "risk", "was_disputed")
    table.publish(
        staged, replaces_table=True, label=model_name, report={"area_under_roc": auc}
    )
    logger.info("model %s: area under the ROC curve %s", model_name, auc)
    return table.read()


def score_with_saved_model(seats: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score each order's ``risk`` with the most recently trained model."""
    latest_commit = warehouse.table(RISK_TABLE).latest()
    if not latest_commit:
        raise MissingTableError(f"no risk model has been trained in {warehouse}")
    model = Scorecard.from_json(_model_file(warehouse, latest_commit.label).read_text())
    return _score(model, order_features(seats))


def train_risk_model(
    features: DataFrame, webhooks: DataFrame, cutoff: date
) -> Scorecard:
    """Train on orders paid before the cutoff, labeled with the disputes received before it.

    Recent orders have had little time to be disputed. To avoid biasing scores downward, order age
    is a feature during training and is fixed at ``_MATURE_DAYS`` during scoring.
    """
    history = features.filter(F.col("paid_at") < start_of_day(F.lit(cutoff)))
    age_days = F.least(
        F.datediff(F.lit(cutoff), F.to_date("paid_at")), F.lit(_MATURE_DAYS)
    )
    training_data = with_disputes(
        history, webhooks.filter(F.col("received_date") < cutoff)
    ).withColumns(
        {
            "label": F.col("was_disputed"),
            "maturity": log2_bucket(age_days).cast("string"),
        }
    )
    return train(training_data, [*CATEGORIES, *BANDS, "maturity"])


def _score(model: Scorecard, features: DataFrame) -> DataFrame:
    scoring_data = features.withColumn(
        "maturity", log2_bucket(F.lit(_MATURE_DAYS)).cast("string")
    )
    return scoring_data.select("ord_id", model.chance().alias("risk"))


def _model_file(warehouse: Warehouse, model_name: str) -> SharedPath:
    return warehouse.folder / "_models" / f"{model_name}.json"
