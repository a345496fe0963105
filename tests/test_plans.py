"""Tests for query plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan
from tripmart.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_data, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )
    return lambda name: get_executed_plan(QUERIES[name](spark, small_data))


@pytest.mark.parametrize(
    "name", ["ticket_request_plan", "route_lookup_coverage", "departure_connections"]
)
def test_uses_equi_joins_without_forced_broadcast(plan_of, name):
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["dedup_tickets", "dedup_availability", "skip_failed_requests"]
)
def test_response_body_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    parse_expr = (
        "from_json(StructField(parts,MapType(StringType,ArrayType(ArrayType(StructType"
    )
    assert plan.count(parse_expr) == 1
    assert "Python" not in plan


def test_undisputed_seats_are_dropped_before_any_shuffle(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plan = get_executed_plan(QUERIES["chargeback_mart"](spark, small_data))
    pre_shuffle_plan = plan[: plan.index("tickets_all")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "LeftSemi" in pre_shuffle_plan


def test_large_disputed_order_set_is_not_broadcast(plan_of):
    plan = plan_of("chargeback_mart")
    assert "GreaterThanOrEqual(ord_id," in plan and "BroadcastExchange" not in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_report_prunes_unused_columns(plan_of):
    read_schemas = set(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of("chargeback_maturation_curve"))
    )
    assert read_schemas == {
        "ord_id:bigint,pay_created_at:timestamp_ntz",
        "order_id:bigint,received_date:date",
    }


def test_date_filters_are_pushed_down_to_response_log_scan(plan_of):
    assert "GreaterThanOrEqual(trip_date,2024-04-01)" in plan_of("fetch_tickets")
    assert "GreaterThanOrEqual(dia,2024-04-03)" in plan_of("fetch_availability")


def test_order_dispute_join_adds_no_extra_shuffle(plan_of):
    assert plan_of("chargeback_rate_by_segment").count("Exchange hashpartitioning") == 3
