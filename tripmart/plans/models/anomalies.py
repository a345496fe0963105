"""Unsupervised anomaly detection for orders."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import lookup_value
from tripmart.plans.models.features import BANDS, order_features
from tripmart.sources.scratch import materialize


def anomaly_scores(seats: DataFrame) -> DataFrame:
    """Compute each order's histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

    Each feature contributes log(count of the mode / count of the order's value), so an order that
    matches the mode of every feature scores 0. ``rarest_feature`` is the largest contributor.
    """
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, {name} AS value)" for name in BANDS
    )
    features = materialize(order_features(seats).select("ord_id", *BANDS)).rows
    histogram = (
        features.selectExpr(f"inline(array({feature_structs}))")
        .groupBy("feature", "value")
        .count()
    )
    # Safe to collect: all features are binned, so the histogram has a few hundred rows at any scale.
    counts = defaultdict(dict)
    for feature, value, count in histogram.collect():
        counts[feature][value] = count
    feature_scores = {
        name: lookup_value(_rarity_scores(counts[name]), name) for name in BANDS
    }
    score_structs = ", ".join(
        f"struct({name} AS part, '{name}' AS feature)" for name in BANDS
    )
    return (
        features.withColumns(feature_scores)
        .withColumn("anomaly_score", F.expr(" + ".join(BANDS)))
        .selectExpr(
            "ord_id",
            "anomaly_score",
            f"if(anomaly_score > 0, greatest({score_structs}).feature, NULL) AS rarest_feature",
        )
    )


def _rarity_scores(counts: dict[str, int]) -> dict[str, float]:
    return {
        value: math.log(max(counts.values()) / count) for value, count in counts.items()
    }
