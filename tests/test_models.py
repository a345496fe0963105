"""Tests for model quality on held-out data and for data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, run_sql, table, values
from tripmart.functions.dates import DayRange
from tripmart.plain_sql import plain_sql
from tripmart.plans.models import (
    anomalies,
    classifier,
    demand,
    queries,
    risk,
    segments,
    wins,
)
from tripmart.sources.tables import read_table, read_tables

WEEK = DayRange.of("2024-03-25", "2024-03-31")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.70), ("sf0.1", 0.77)])
def test_risk_model_meets_holdout_auc_threshold(
    spark, data_root, warehouse, scale, least
):
    data_dir = str(data_root / scale)
    scored_df = queries.chargeback_risk_model(spark, data_dir, warehouse=warehouse)
    holdout_sql = f"({plain_sql('sold_orders')}) WHERE pay_created_at >= '2024-01-01'"
    assert_matches_sql(
        scored_df.drop("risk"),
        f"SELECT ord_id, was_disputed FROM {holdout_sql}",
        data_dir,
    )
    pdf = scored_df.toPandas()
    auc = area_under_roc(pdf.risk, pdf.was_disputed)
    assert pdf.risk.between(0, 1).all() and auc >= least
    reported_auc = warehouse.table(risk.RISK_TABLE).loads()[-1].report["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.002)


def test_risk_model_has_no_leakage_and_scores_match_after_reload(
    spark, medium_data, warehouse
):
    seats_df, webhooks_df = read_tables(
        spark, medium_data, "tickets_all", "dispute_hooks"
    )
    full_scores = dict(
        values(
            risk.train_and_score(seats_df, webhooks_df, "2024-01-01", warehouse),
            "ord_id",
            "risk",
        )
    )
    reloaded_scores = dict(values(risk.score_with_saved_model(seats_df, warehouse)))
    assert {
        order_id: reloaded_scores[order_id] for order_id in full_scores
    } == full_scores

    truncated_seats_df = seats_df.join(
        seats_df.where("pay_created_at < '2024-02-01'"), "ord_id", "left_semi"
    )
    truncated_webhooks_df = webhooks_df.where("received_date < '2024-01-01'")
    scored_df = risk.train_and_score(
        truncated_seats_df, truncated_webhooks_df, "2024-01-01", warehouse
    )
    truncated_scores = dict(values(scored_df, "ord_id", "risk"))
    assert truncated_scores == pytest.approx(
        {order_id: full_scores[order_id] for order_id in truncated_scores}
    )


@pytest.mark.parametrize("past_orders", [0, 2])
def test_predicts_constant_probability_without_both_label_classes(
    spark, warehouse, past_orders
):
    days = ["2023-12-01"] * past_orders + ["2024-03-01", "2024-03-02"]
    orders = [
        {"ord_id": n, "pay_created_at": day, "pay_installments": n}
        for n, day in enumerate(days)
    ]
    lost_disputes = [
        {"hook_id": n, "order_id": n, "dispute_created_at": day, "status": "perdida"}
        for n, day in enumerate(days)
    ]
    seats_df = table(spark, "tickets_all", *orders)
    webhooks_df = table(spark, "dispute_hooks", *lost_disputes)
    risk_scores = values(
        risk.train_and_score(seats_df, webhooks_df, "2024-01-01", warehouse), "risk"
    )
    win_probs = values(
        wins.predict_win_probabilities(seats_df, webhooks_df, "2024-02-01"),
        "win_chance",
    )
    assert (
        0 < risk_scores[0] == risk_scores[1] < 1
        and 0 < win_probs[0] == win_probs[1] < 1
    )


def test_win_model_meets_holdout_auc_threshold(spark, large_data):
    scored_df = queries.dispute_win_model(spark, large_data)
    expected_sql = f"""
        SELECT order_id, dispute_created_at,
            CASE status WHEN 'ganha' THEN true WHEN 'perdida' THEN false END AS won
        FROM ({plain_sql('latest_notifications')}) WHERE dispute_created_at >= '2024-02-01'"""
    assert_matches_sql(scored_df.drop("win_chance"), expected_sql, large_data)
    pdf = scored_df.toPandas()
    assert pdf.win_chance.between(0, 1).all()
    assert area_under_roc(pdf.dropna().win_chance, pdf.dropna().won) >= 0.70


@pytest.mark.parametrize("scale, most", [("sf0.01", 1.15), ("sf0.1", 1.0)])
def test_forecast_mae_is_within_tolerance_of_seasonal_naive_baseline(
    spark, data_root, scale, most
):
    data_dir = str(data_root / scale)
    forecast_df = queries.route_demand_forecast(spark, data_dir)
    expected_sql = f"""
        SELECT origem, destino, trip_date, count(*) FILTER (leaves_at::DATE = trip_date) AS actual,
            count(*) FILTER (leaves_at::DATE = trip_date - 7) AS last_week
        FROM (
            SELECT *, DATE '2024-03-25' + unnest(range(7))::INT AS trip_date
            FROM ({plain_sql('distinct_tickets')}) WHERE is_sale AND origem || destino IS NOT NULL
        )
        GROUP BY ALL HAVING min(leaves_at) < '2024-03-25'"""
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, data_dir)
    pdf = forecast_df.toPandas()
    assert (pdf.forecast >= 0).all() and np.isfinite(pdf.forecast).all()
    mae, baseline_mae = (
        (pdf[column] - pdf.actual).abs().mean() for column in ("forecast", "last_week")
    )
    assert mae < most * baseline_mae


def test_forecast_has_no_leakage_from_target_week(spark, medium_data):
    tickets_df = read_table(spark, medium_data, "rota")
    truncated_df = tickets_df.where(F.col("datahoraviagem") < str(WEEK.first))
    truncated_forecast, full_forecast = (
        values(demand.forecast_demand(df, WEEK)) for df in (truncated_df, tickets_df)
    )
    assert [row[3] for row in truncated_forecast] == pytest.approx(
        [row[3] for row in full_forecast]
    )


def test_missing_day_does_not_lower_forecast(spark):
    days = [
        day
        for day in DayRange.of("2024-02-26", "2024-03-24")
        if str(day) != "2024-03-19"
    ]
    tickets = [
        {
            "origem": "1",
            "destino": "2",
            "status": "V",
            "datahoraviagem": f"{day} 08:00",
            "cpf": str(n),
        }
        for day in days
        for n in range(9 if day.weekday() == 4 else 3)
    ]
    forecast_df = demand.forecast_demand(table(spark, "rota", *tickets), WEEK)
    assert [row[3] for row in values(forecast_df)] == pytest.approx(
        [3, 3, 3, 3, 9, 3, 3]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    data_dir = str(data_root / scale)
    segments_df = queries.customer_segments(spark, data_dir)
    expected_sql = """
        SELECT cus_id, count(DISTINCT ord_id) AS orders, count(DISTINCT des_name) AS destinations,
            greatest(DATE '2024-04-15' - max(pay_created_at)::DATE, 0)::INT AS idle_days,
            count(order_id) > 0 AS was_disputed
        FROM tickets_all LEFT JOIN dispute_hooks ON order_id = ord_id
        WHERE cus_id IS NOT NULL AND pay_created_at IS NOT NULL GROUP BY cus_id"""
    assert_matches_sql(segments_df.drop("segment"), expected_sql, data_dir)
    pdf = segments_df.toPandas()
    features = np.log1p(pdf[["orders", "destinations", "idle_days"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert squared_distances[pdf.index, pdf.segment].sum() <= 0.35 * features.size
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_identical_customers_share_a_segment(spark):
    orders = [
        {"ord_id": n, "cus_id": n, "pay_created_at": "2024-05-01"} for n in range(3)
    ]
    seats_df = table(spark, "tickets_all", *orders)
    webhooks_df = table(spark, "dispute_hooks")
    segments_df = segments.customer_segments(seats_df, webhooks_df, "2024-04-15")
    assert values(segments_df, "idle_days", "segment") == [(0, 0)] * 3


def test_anomalous_order_scores_highest_and_reports_top_feature(spark):
    orders = [{"ord_id": n, "pay_created_at": "2024-04-01 14:00"} for n in range(50)]
    orders.append({"ord_id": 50, "pay_created_at": "2024-04-01 03:00"})
    scores = values(
        anomalies.anomaly_scores(table(spark, "tickets_all", *orders, orders[0]))
    )
    assert scores[:50] == [(n, 0.0, None) for n in range(50)]
    assert scores[50] == (50, pytest.approx(np.log(50)), "time_of_day")


def test_anomalous_orders_are_disputed_more_often(spark, medium_data):
    scores_pdf = queries.order_anomaly_scores(spark, medium_data).toPandas()
    orders_pdf = run_sql(plain_sql("sold_orders"), medium_data).to_pandas()
    joined_pdf = orders_pdf.merge(scores_pdf, on="ord_id", validate="1:1")
    assert len(joined_pdf) == len(orders_pdf) == len(scores_pdf)
    assert area_under_roc(joined_pdf.anomaly_score, joined_pdf.was_disputed) > 0.65


def test_classifier_learns_rare_value_of_high_cardinality_feature(spark):
    train_df = spark.range(50_006).selectExpr(
        "if(id < 50000, string(id div 10), 'rare') AS shop",
        "id % 10 = 0 OR id >= 50000 AS label",
    )
    probability_col = classifier.train(train_df, ["shop"]).chance()
    shops_df = spark.sql("SELECT explode(array('rare', '7', 'unseen')) AS shop")
    rare_prob, *other_probs = (
        row[0] for row in shops_df.select(probability_col).collect()
    )
    assert rare_prob > 0.5 and max(other_probs) < 0.15
