"""Segment customers by purchase behaviour to compare dispute rates among similar accounts."""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_date_param
from tripmart.plans.disputes.orders import flag_disputed
from tripmart.session import run_concurrently
from tripmart.sources.scratch import materialize

_BEHAVIOUR_FEATURES = ("orders", "destinations", "idle_days")
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 3


def customer_segments(
    seats: DataFrame, webhooks: DataFrame, today: date | str, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by order frequency, distinct destinations and recency.

    Customers with identical features are aggregated into one weighted point, which keeps the
    training set small. Segments are numbered from most to least recently active.
    """
    paid_seats = seats.dropna(subset=["cus_id", "pay_created_at"])
    idle_days = F.datediff(
        F.lit(parse_date_param(today)), F.to_date(F.max("pay_created_at"))
    )
    materialized = materialize(
        flag_disputed(
            paid_seats.select("cus_id", "ord_id", "des_name", "pay_created_at"),
            webhooks,
        )
        .groupBy("cus_id")
        .agg(
            F.expr("count(DISTINCT ord_id) AS orders"),
            F.expr("count(DISTINCT des_name) AS destinations"),
            F.greatest(idle_days, F.lit(0)).alias("idle_days"),
            F.expr("max(was_disputed) AS was_disputed"),
        )
    )
    customers = materialized.rows
    if not materialized.row_count:
        return customers.withColumn("segment", F.lit(0))
    feature_vector = _standardize_features(customers)
    # Sort so that each seed picks the same initial centroids regardless of the input layout.
    feature_counts = materialize(
        customers.groupBy(*_BEHAVIOUR_FEATURES).count().orderBy(*_BEHAVIOUR_FEATURES)
    ).rows
    training_data = feature_counts.withColumn("features", feature_vector)
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=num_segments, weightCol="count", solver="row", maxIter=100, tol=0.005
    )
    fit_tasks = [
        partial(k_means(seed=seed).fit, training_data)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(
        run_concurrently(seats.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    predictions = best_model.transform(customers.withColumn("features", feature_vector))
    recency_ranks = (
        np.argsort([centroid[-1] for centroid in best_model.clusterCenters()])
        .argsort()
        .tolist()
    )
    return predictions.select(
        *customers.columns, F.get(F.lit(recency_ranks), "prediction").alias("segment")
    )


def _standardize_features(customers: DataFrame) -> Column:
    """Return a vector of log1p-transformed features scaled to zero mean and unit variance."""
    stat_exprs = [
        f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in _BEHAVIOUR_FEATURES
    ]
    scaled_features = [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            _BEHAVIOUR_FEATURES, customers.selectExpr(*stat_exprs).first()
        )
    ]
    return array_to_vector(F.array(*scaled_features))
