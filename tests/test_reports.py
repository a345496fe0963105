"""Tests for the reports, using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import make_departure, make_lookup_response, table, values
from tripmart.functions.dates import DayRange
from tripmart.plans.audits import coverage, lookup_answers
from tripmart.plans.disputes import rates, state
from tripmart.plans.fraud import identifiers, rings, velocity
from tripmart.plans.network import connections, distances, prices
from tripmart.plans.sales import revenue, seats, transactions

CARD = {"pay_bin": "000001", "pay_last_4": "0002", "pay_holder_birthdate": "1990-01-01"}


@pytest.fixture
def rows(spark):
    """Return a factory that builds an input table from column names, tuples and shared defaults."""

    def build_table(name: str, columns: str, *data: tuple, **defaults):
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in data
        ]
        if name == "dispute_hooks":
            records = [
                {"hook_id": hook_id, **row} for hook_id, row in enumerate(records)
            ]
        return table(spark, name, *records)

    return build_table


def test_recurring_status_starts_new_period(rows):
    history = [
        ("aberta", 1),
        ("aberta", 1),
        ("ganha", 2),
        ("aberta", 2),
        ("aberta", 5),
        (None, 6),
    ]
    events = [(status, datetime(2024, 4, day)) for status, day in history]
    periods_df = state.status_history(
        rows("dispute_hooks", "status updated_at", *events, order_id=1)
    )
    assert values(periods_df, "period_no", "status", "valid_to", "deliveries") == [
        (1, "aberta", datetime(2024, 4, 2), 2),
        (2, "ganha", datetime(2024, 4, 2), 1),
        (3, "aberta", None, 2),
    ]


def test_daily_exposure_tracks_amount_changes_and_reopened_disputes(rows):
    webhooks_df = rows(
        "dispute_hooks",
        "order_id status amount_disputed updated_at",
        (1, "aberta", "100", "2024-03-01"),
        (1, "em_analise", "80", "2024-04-02"),
        (1, "ganha", "80", "2024-04-03"),
        (1, "aberta", "80", "2024-04-04"),
        (2, "aberta", "cem", "2024-04-03"),
    )
    exposure_df = state.daily_exposure(
        webhooks_df, DayRange.of("2024-04-01", "2024-04-04")
    )
    assert [row[1:] for row in values(exposure_df)] == [
        (1, 100),
        (1, 80),
        (1, 0),
        (2, 80),
    ]


def test_reply_queue_ranks_overdue_after_no_deadline(rows):
    deadlines = [(1, "2024-04-14", "9"), (2, None, "9"), (3, "2024-04-17", "5")]
    deadlines += [(4, "2024-04-17", "6"), (5, "2024-04-18", None)]
    webhooks_df = rows(
        "dispute_hooks",
        "order_id reply_by_date amount_disputed",
        *deadlines,
        status="aberta",
    )
    queue = values(
        state.reply_queue(webhooks_df, "2024-04-15"),
        "queue_position",
        "order_id",
        "urgency",
    )
    assert [row[1:] for row in queue] == [
        (4, "urgent"),
        (3, "urgent"),
        (5, "normal"),
        (2, "no_deadline"),
        (1, "overdue"),
    ]


def test_cube_subtotal_counts_distinct_orders(rows):
    trips = [("2024-04-01 05:59",), ("2024-04-01 06:00",)]
    tickets_df = rows(
        "tickets_all", "res_departure_at", *trips, ord_id=1, pay_created_at="2024-04-01"
    )
    cube_df = rates.rate_by_lead_time_and_age(
        tickets_df, rows("dispute_hooks", "order_id", (1,), (1,))
    )
    by_lead_time_df = cube_df.filter("age_band = 'all' AND tipo_de_viagem = 'all'")
    assert values(by_lead_time_df, "lead_band", "disputed_orders") == [
        ("all", 1),
        ("under_24h", 1),
        ("under_6h", 1),
    ]


def test_card_velocity_includes_ties_and_excludes_window_start(rows):
    payments = [
        (1, 7, "10:00"),
        (2, 7, "10:00:01"),
        (3, 8, "11:00"),
        (4, None, "11:00"),
    ]
    orders = [
        (order_id, customer_id, f"2024-04-01 {time}")
        for order_id, customer_id, time in payments
    ]
    velocity_df = velocity.card_velocity(
        rows("tickets_all", "ord_id cus_id pay_created_at", *orders, **CARD)
    )
    assert values(velocity_df) == [
        (1, 1, 1, 1, 1),
        (2, 2, 2, 2, 1),
        (3, 3, 4, 4, 2),
        (4, 3, 4, 4, 2),
    ]


def test_customer_history_counts_disputes_from_day_after_receipt(rows):
    payments = [
        (1, "2024-04-01"),
        (2, "2024-04-02 23:59"),
        (3, "2024-04-03"),
        (4, "2024-04-03"),
    ]
    history_df = velocity.customer_history(
        rows("tickets_all", "ord_id pay_created_at", *payments, cus_id=7),
        rows(
            "dispute_hooks",
            "order_id received_date",
            (1, "2024-04-02"),
            (3, "2024-01-01"),
        ),
    )
    actual = values(
        history_df,
        "ord_id",
        "prior_orders",
        "seconds_since_previous",
        "prior_disputed_orders",
    )
    assert actual == [(1, 0, None, 0), (2, 1, 172_740, 0), (3, 2, 60, 1), (4, 2, 60, 1)]


def test_shared_identifiers_link_customers_and_trigger_blocklist_hits(rows):
    tickets_df = rows(
        "tickets_all",
        "ord_id cus_id cus_email pay_holder_phone pay_created_at",
        (1, 30, "A@mail.example", "", "2024-03-01"),
        (2, 20, " a@mail.example", "555", "2024-04-02"),
        (3, 10, None, " 555", "2024-04-02"),
        (4, 40, "", " ", "2024-04-02"),
    )
    webhooks_df = rows(
        "dispute_hooks",
        "order_id kind status received_date",
        (1, "chargeback", "perdida", "2024-04-01"),
    )
    expected_ring = [(customer_id, 10, 3, 1) for customer_id in (10, 20, 30)]
    assert values(rings.customer_rings(tickets_df, webhooks_df)) == [
        *expected_ring,
        (40, 40, 1, 0),
    ]
    assert values(rings.dispute_proximity(tickets_df, webhooks_df)) == [
        (10, 2, 30),
        (20, 1, 30),
        (30, 0, 30),
    ]
    assert values(identifiers.blocklist_hits(tickets_df, webhooks_df)) == [
        (2, "email", date(2024, 4, 1), False)
    ]


def test_dispute_proximity_traverses_long_customer_chain(rows):
    chain = [(n, n, f"{n // 2}@mail.example", str((n + 1) // 2)) for n in range(301)]
    tickets_df = rows("tickets_all", "ord_id cus_id cus_email pay_holder_phone", *chain)
    webhooks_df = rows(
        "dispute_hooks", "order_id", (0,), (300,), kind="chargeback", status="perdida"
    )
    expected = [(n, n, 0) if n <= 150 else (n, 300 - n, 300) for n in range(301)]
    assert values(rings.dispute_proximity(tickets_df, webhooks_df)) == expected


def test_rolling_7d_revenue_uses_calendar_days(rows):
    sales = [
        ("V", "10", 1),
        ("V", "10", 1),
        ("C", "4.5", 7),
        ("T", "1,5", 7),
        ("V", "3", 8),
    ]
    dated_sales = [
        (status, fare, f"2024-03-0{day} 08:00") for status, fare, day in sales
    ]
    tickets_df = rows(
        "rota", "status tarifa datahoraviagem", *dated_sales, origem="1", destino="2"
    )
    actual = values(
        revenue.daily_revenue(tickets_df),
        "trip_date",
        "unreadable_fares",
        "net_fare_7d",
    )
    assert [row[1:] for row in actual] == [
        (0, 10),
        (1, Decimal("5.5")),
        (0, Decimal("-1.5")),
    ]


def test_exchanged_tickets_free_their_seat_and_form_chains(rows):
    seat = dict.fromkeys(
        ["empresa", "servico", "origem", "datahoraviagem", "poltrona"], "1"
    )
    history = [
        ("1", "nan", "V"),
        ("2", "1.0", "T"),
        ("2", "1.0", "T"),
        ("3", None, "V"),
        ("4", "9", "C"),
    ]
    tickets_df = rows(
        "rota", "transacaoid transacaoidoriginal status", *history, **seat
    )
    assert values(
        seats.find_double_booked_seats(tickets_df), "tickets", "first_transacaoid"
    ) == [(2, "2")]
    assert values(transactions.match_cancellations(tickets_df), "verdict") == [
        "no_original"
    ]
    chains = values(transactions.exchange_chains(tickets_df))
    assert (chains[1], chains[3]) == (
        ("2", "1", 1, "complete"),
        ("4", "4", 0, "broken"),
    )


def test_connections_span_midnight_and_exclude_return_trips(rows):
    departures = [
        ("early", 3, "01 23:59"),
        ("back", 1, "02 00:00"),
        ("a", 1, "02 00:05"),
    ]
    departures += [
        ("b", 5, "02 00:05"),
        ("last", 4, "02 03:30"),
        ("late", 3, "02 03:31"),
    ]
    departures_df = rows(
        "disponibilidade_rota",
        "servico grupoorigemid grupodestinoid saida chegada",
        ("in", 1, 2, "2024-04-01 20:00", "2024-04-01 23:30"),
        *[
            (service, 2, dest_id, f"2024-04-{ts}", "2024-04-09 00:00")
            for service, dest_id, ts in departures
        ],
    )
    inbound_df = connections.onward_connections(departures_df).filter("servico = 'in'")
    assert values(inbound_df, "connections", "next_servico", "wait_minutes") == [
        (2, "b", 35)
    ]


def test_shortest_path_minimizes_distance_not_leg_count(rows):
    legs = [(1, 2, 10.0), (2, 3, 10.0), (1, 3, 50.0), (3, 4, float("inf")), (5, 1, 1.0)]
    distances_df = distances.distances_from_hub(
        rows("disponibilidade_rota", "grupoorigemid grupodestinoid km", *legs)
    )
    assert values(distances_df) == [(1, 1, 0.0, 0), (2, 1, 10.0, 1), (3, 1, 20.0, 1)]


def test_fare_regression_handles_perfect_fit_and_constant_distance(rows):
    offers = [(1, km, 0.3 * km) for km in (110.0, 230.0, 770.0)] + [
        (2, 90.0, 5.0),
        (2, 90.0, 6.0),
    ]
    departures_df = rows(
        "disponibilidade_rota", "empresaid km preco", *offers, classe=" leito"
    )
    assert values(prices.fit_fare_to_distance(departures_df)) == [
        (1, "LEITO", 3, 0.0, pytest.approx(0.3), 0.0),
        (2, "LEITO", 2, None, None, None),
    ]


def test_ticket_gaps_span_days_without_trips(rows):
    trips = [(f"2024-03-0{day}", f"day {day}") for day in (1, 3, 4, 5)]
    departures_df = rows(
        "disponibilidade_rota", "datacorrida saida", *trips, servico="7"
    )
    gaps_df = coverage.ticket_gaps(
        departures_df,
        rows("rota", "servico datahoraviagem", ("7", "day 4")),
        "2024-03-31",
    )
    assert [(start.day, end.day, n) for _, start, end, n in values(gaps_df)] == [
        (1, 3, 2),
        (5, 5, 1),
    ]


def test_validation_quarantines_unparseable_responses(spark, warehouse):
    responses = [
        make_lookup_response(1, [make_departure(), {}]),
        *[make_lookup_response(2, '{"erro": 1}')] * 2,
    ]
    validation_df = lookup_answers.validate_lookups(
        table(spark, "availability_responses", *responses), warehouse
    )
    assert values(validation_df) == [
        (1, "ok", 2, None, 1),
        (2, "unreadable", None, None, None),
    ]
    assert values(warehouse.read(lookup_answers.INVALID_LOOKUPS), "body") == [
        '{"erro": 1}'
    ]
