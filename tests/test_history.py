"""Tests for warehouse table maintenance. Tickets and malformed response bodies are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_departure,
    get_file_mtimes,
    make_lookup_response,
    table,
    make_ticket_response,
    values,
)
from tripmart import schemas
from tripmart.errors import RowCountError
from tripmart.functions.dates import DayRange
from tripmart.plans.history import flatten, merge, repair
from tripmart.plans.sales.queries import route_daily_revenue


def test_merge_keeps_latest_ticket_version(spark, warehouse):
    old_ticket = {"poltrona": "1", "numerobpe": "None", "tarifa": "40"}
    existing_df = table(
        spark, "rota", old_ticket, old_ticket, *[{"poltrona": "2", "tarifa": "nan"}] * 2
    )
    corrections = [{"poltrona": "1", "tarifa": 60}, {"poltrona": "1", "tarifa": 70}]
    log_df = table(
        spark,
        "ticket_responses",
        make_ticket_response(1, corrections, fetched_at="2024-04-09 04:00"),
        make_ticket_response(2, [{"poltrona": "1", "tarifa": 50}, {"poltrona": "3"}]),
    )
    merged_df = merge.merge_tickets(existing_df, log_df, warehouse)
    unchanged_row = ("2", None, "kept")
    expected = [
        ("1", "60", "updated"),
        unchanged_row,
        unchanged_row,
        ("3", None, "inserted"),
    ]
    assert values(merged_df, "poltrona", "tarifa", "merge_action") == expected
    report = warehouse.table("rota").loads()[-1].report
    assert report == {"inserted": 1, "updated": 1, "kept": 2}
    rerun_df = merge.merge_tickets(merged_df, log_df, warehouse)
    assert_same_rows(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_incremental_merge_writes_only_changed_rows_and_updates_reports(
    spark, warehouse
):
    def make_response(response_id: int, day: int, seat: int, fare: int) -> dict:
        trip = {
            "origem": 1,
            "destino": 2,
            "status": "V",
            "dataHoraViagem": "2024-04-01 10:00",
        }
        ticket = trip | {"poltrona": seat, "tarifa": fare}
        return make_ticket_response(
            response_id, [ticket], fetched_at=f"2024-04-0{day} 04:00"
        )

    def merge_and_get_revenue(*responses: dict):
        log_df = table(spark, "ticket_responses", *responses)
        merge.merge_tickets(table(spark, "rota"), log_df, warehouse)
        return route_daily_revenue(spark, warehouse.folder.uri).first().net_fare

    initial = [make_response(1, 2, 1, 40), make_response(2, 2, 2, 5)]
    correction = make_response(3, 9, 1, 60)
    assert merge_and_get_revenue(*initial) == 45
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(warehouse).items()
        if path.is_file()
    }
    assert merge_and_get_revenue(*initial, correction) == 65
    assert initial_mtimes.items() <= get_file_mtimes(warehouse).items()
    assert [load.row_count for load in warehouse.table("rota").live_loads()] == [2, 1]
    assert merge_and_get_revenue(*initial, correction, make_response(4, 5, 1, 50)) == 65


def test_repair_publishes_new_table_version(spark, warehouse):
    warehouse.table("rota").append(table(spark, "rota", *[{"tarifa": "nan"}] * 2))
    repair.rewrite_tickets(warehouse.read("rota"), warehouse)
    assert values(warehouse.read("rota"), "tarifa") == [None]


def test_merge_departures_overwrites_existing_values_with_null(spark, warehouse):
    existing_df = table(spark, "disponibilidade_rota", {"servico": "7", "preco": 80.0})
    responses = [
        make_lookup_response(1, [make_departure(servico="7")]),
        make_lookup_response(2, [{"servico": "8"}]),
    ]
    merged_df = merge.merge_departures(
        existing_df, table(spark, "availability_responses", *responses), warehouse
    )
    assert values(merged_df, "servico", "preco", "merge_action") == [
        ("7", None, "updated")
    ]
    assert values(warehouse.read(merge.MERGE_QUARANTINE), "response_id") == [2]


def test_repair_is_idempotent(spark, warehouse):
    rows = [
        {"empresa": "nan", "transacaoid": "None", "estacaoid": "1.0"},
        {"transacaoid": "5", "estacaoid": "2.0", "datahoraviagem": "2024-03-01 10:00"},
        {"empresa": "NaN", "estacaoid": "-2.0", "datahoraviagem": "01/03/2024 10:00"},
    ]
    repaired_df = repair.rewrite_tickets(table(spark, "rota", *rows), warehouse)
    assert values(repaired_df, "empresa", "estacaoid", "copies", "trip_date") == [
        (None, "2", 2, date(2024, 3, 1)),
        ("NaN", "-2.0", 1, None),
    ]
    tickets_df = repaired_df.select(*schemas.TICKETS.names)
    assert_same_rows(
        repair.repaired_tickets(tickets_df).select(*tickets_df.columns), tickets_df
    )


def test_repair_that_loses_rows_is_not_published(spark, warehouse, monkeypatch):
    original_repair = repair.repaired_tickets
    monkeypatch.setattr(
        repair, "repaired_tickets", lambda df: original_repair(df).limit(1)
    )
    with pytest.raises(RowCountError):
        repair.rewrite_tickets(
            table(spark, "rota", {"poltrona": "1"}, {"poltrona": "2"}), warehouse
        )
    assert warehouse.read_if_exists(repair.REPAIRED_TABLE) is None


def test_flatten_rerun_overwrites_only_requested_date(spark, warehouse):
    def create_log_df(fare: str, second_body: str):
        body = f'[{{"tarifa": {fare}}}]'
        first_day = [make_ticket_response(1, body)] * 2 + [
            make_ticket_response(2, second_body)
        ]
        second_day = [
            make_ticket_response(n, text, trip_date="2024-04-02")
            for n, text in ((3, body), (4, ""))
        ]
        return table(spark, "ticket_responses", *first_day, *second_day)

    flatten.flatten_log(create_log_df("1.50", "[{"), warehouse)
    assert values(warehouse.read(flatten.RECORD_QUARANTINE), "response_id") == [2, 4]
    records_df = flatten.flatten_log(
        create_log_df("2.50", "[]"), warehouse, DayRange.of("2024-04-01")
    )
    assert values(records_df, "response_id", "tarifa") == [(1, "2.50"), (3, "1.50")]
    assert values(warehouse.read(flatten.RECORD_QUARANTINE), "response_id") == [4]
