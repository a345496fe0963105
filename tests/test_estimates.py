"""Validate approximate queries against exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.support import run_sql, values
from tripmart import schemas
from tripmart.operators.columns import conform_to_schema
from tripmart.plain_sql import plain_sql
from tripmart.plans.fraud import queries as fraud
from tripmart.plans.fraud.summaries import frequent_cards
from tripmart.plans.sales import queries as sales
from tripmart.plans.sales.seats import passenger_estimates, passenger_sketches


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_passenger_counts_are_exact_at_low_cardinality(spark, data, warehouse):
    exact_counts = query_exact_rows(
        f"""SELECT origem, destino, date_trunc('week', leaves_at)::DATE AS week,
                count(DISTINCT documentopassageiro)
            FROM ({plain_sql('distinct_tickets')})
            WHERE origem || destino || documentopassageiro || leaves_at IS NOT NULL
            GROUP BY origem, destino, ROLLUP (week)""",
        data,
    )
    actual = values(sales.approx_route_passengers(spark, data, warehouse))
    assert len(actual) == len(exact_counts) and set(actual) == set(exact_counts)
    assert warehouse.read(sales.PASSENGER_SKETCHES).count() == sum(
        bool(row[2]) for row in exact_counts
    )


def test_passenger_sketches_are_compact_and_stable_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS origem",
        "2 AS destino",
        "id % 200000 AS documentopassageiro",
        "if(id < 150000, '2024-03-04 10:00', '2024-03-17 10:00') AS datahoraviagem",
    )
    tickets = conform_to_schema(df, schemas.TICKETS)
    sketches = passenger_sketches(tickets)
    assert all(len(sketch) < 70_000 for sketch in values(sketches, "sketch"))
    estimates = values(passenger_estimates(sketches))
    assert [row[-1] for row in estimates] == pytest.approx(
        [200_000, 150_000, 150_000], rel=0.05
    )
    assert (
        values(
            passenger_estimates(
                passenger_sketches(tickets.union(tickets).repartition(5))
            )
        )
        == estimates
    )


@pytest.mark.parametrize("data", ["large_data", "crowded_data"], indirect=True)
def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = query_exact_rows(
        f"""SELECT sales_platform_group,
                EXISTS (SELECT 1 FROM dispute_hooks WHERE order_id = ord_id) AS disputed,
                list(antecipacao / 3600e6 ORDER BY antecipacao)
            FROM ({plain_sql('seats_with_attributes')})
            WHERE antecipacao IS NOT NULL GROUP BY 1, 2""",
        data,
    )
    actual = {
        row[:2]: row[2:]
        for row in values(fraud.approx_lead_time_quantiles(spark, data))
    }
    assert len(actual) == len(groups)
    for platform, disputed, lead_times in groups:
        n, *estimates = actual[platform, disputed]
        assert n == len(lead_times) and estimates == sorted(estimates)
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n) + 1)
            assert lead_times[min_rank - 1] <= estimate <= lead_times[max_rank - 1]


def test_frequent_card_counts_are_exact_below_sketch_capacity(spark, data):
    exact_counts = query_exact_rows(
        """SELECT pay_bin, pay_last_4, pay_holder_birthdate, count(*), sum(count(*)) OVER ()
           FROM tickets_all WHERE pay_bin || pay_last_4 || pay_holder_birthdate IS NOT NULL
           GROUP BY 1, 2, 3""",
        data,
    )
    required, allowed = (
        {row for row in exact_counts if row[3] * n >= row[4]} for n in (1000, 2000)
    )
    assert required <= set(values(fraud.approx_frequent_cards(spark, data))) <= allowed


def test_frequent_cards_are_detected_above_sketch_capacity(spark):
    # Synthetic cards: one with a third of the seats, 50 at the frequency threshold, 100 just under half the threshold.
    card_expr = """CASE WHEN id < 200000 THEN 'hot é' WHEN id < 230000 THEN concat('in ', id % 50)
                   WHEN id < 259900 THEN concat('out ', id % 100) ELSE string(id) END"""
    df = spark.range(600_010).selectExpr(
        f"{card_expr} AS pay_bin",
        "if(id < 600000, '', NULL) AS pay_last_4",
        "'1990-01-01' AS pay_holder_birthdate",
    )
    result_df = frequent_cards(conform_to_schema(df.repartition(6), schemas.SEATS))
    expected = {"hot é": 200_000} | {f"in {n}": 600 for n in range(50)}
    assert dict(values(result_df, "pay_bin", "seats")) == pytest.approx(
        expected, abs=300
    )
    assert set(values(result_df, "total_seats")) == {600_000}


def test_stratified_sample_meets_exact_quota_per_stratum(spark, data):
    strata = defaultdict(set)
    samples = defaultdict(list)
    orders_sql = f"SELECT ord_id, sales_platform_group, was_disputed FROM ({plain_sql('sold_orders')})"
    for order_id, *stratum in query_exact_rows(orders_sql, data):
        strata[tuple(stratum)].add(order_id)
    for row in fraud.order_review_sample(spark, data).collect():
        samples[row.sales_platform_group, row.is_disputed].append(row)
    assert samples.keys() == strata.keys()
    for (platform, disputed), order_ids in strata.items():
        rows, quota = samples[platform, disputed], math.ceil(
            len(order_ids) / (5 if disputed else 50)
        )
        assert len(rows) == len({row.ord_id for row in rows} & order_ids) == quota
        assert {(row.stratum_orders, row.weight) for row in rows} == {
            (len(order_ids), len(order_ids) / quota)
        }
