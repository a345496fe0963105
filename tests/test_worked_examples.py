"""End-to-end query tests on small synthetic datasets, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import (
    make_departure,
    make_lookup_response,
    make_ticket_response,
    values,
    write_tables,
)
from tripmart.catalog import all_queries
from tripmart.functions.dates import DayRange

APRIL_1, APRIL_2, APRIL_3 = (date(2024, 4, day) for day in (1, 2, 3))
TRIP = {
    "servico": "7",
    "origem": "1",
    "destino": "2",
    "datahoraviagem": "2024-04-03 10:00",
}
OFFER = {
    "servico": "7",
    "grupoOrigemId": 1,
    "grupoDestinoId": 2,
    "saida": "2024-04-03 10:00",
}


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, options: dict | None = None, **tables):
        return all_queries()[name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        )

    return run_query


def rows(columns: str, *records: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in records]


def make_webhook_rows(columns: str, *records: tuple, **defaults) -> list[dict]:
    return [
        row | {"hook_id": n}
        for n, row in enumerate(rows(columns, *records, **defaults))
    ]


def test_backfill_date_ranges_expand_to_days(query):
    ranges = [
        (1, None, None),
        (2, "2024-2-28", "2024-3-1"),
        (3, "2024-3-2", "2024-3-1"),
    ]
    ranges += [(4, "2023-2-29", "2023-3-1"), (5, None, "2024-3-1")]
    requests = rows(
        "request_id data_inicio data_fim", *ranges, requested_at="2024-04-01 00:00"
    )
    assert values(
        query("backfill_request_days", backfill_requests=requests), "request_id", "dia"
    ) == [
        (1, "2024-03-31"),
        *[(2, day) for day in ("2024-02-28", "2024-02-29", "2024-03-01")],
        (4, None),
        (5, None),
    ]


def test_api_health_alerts_on_window_with_many_failures(query):
    statuses = enumerate([200, 200, 429, None, 500])
    responses = [
        make_ticket_response(n, None, status_code=code, elapsed_ms=n)
        for n, code in statuses
    ]
    responses += [
        responses[0],
        make_ticket_response(9, None, empresa_id=2, fetched_at="2024-04-02 04:15"),
    ]
    hosts = [{"empresa_id": 1, "operadora": "north", "host": "https://north.example"}]
    assert values(
        query("stream_api_health", ticket_responses=responses, carrier_hosts=hosts)
    ) == [
        (None, datetime(2024, 4, 2, 4, 15), 1, 1, 0, 0, 0, None, False),
        ("north", datetime(2024, 4, 2, 4), 5, 2, 1, 1, 1, 4, True),
    ]


def test_preview_returns_first_five_records_in_lookup_order(query):
    def make_departures(services: str) -> list[dict]:
        return [make_departure(servico=service) for service in services]

    responses = [
        make_lookup_response(1, make_departures("defg"), origem="9"),
        *[make_lookup_response(2, make_departures("aab"), origem="10")] * 2,
        make_lookup_response(3, [{"servico": "lacks fields"}]),
        make_lookup_response(4, make_departures("z"), dia="2024-04-04"),
    ]
    result_df = query("availability_preview", availability_responses=responses)
    assert values(result_df, "row_no", "servico") == list(enumerate("aabde", 1))


def test_service_catalog_flags_shared_and_stale_services(query):
    trips = [("a", 2, "2024-03-01"), ("a", 1, "2024-03-19"), ("a", 1, "2024-03-19")]
    trips += [("b", None, "2024-03-18"), ("b", 3, None), (None, 1, "2024-03-30")]
    departures = rows("servico empresaid datacorrida", *trips)
    assert values(query("service_catalog", disponibilidade_rota=departures)) == [
        ("a", 2, 2, date(2024, 3, 1), date(2024, 3, 19), 2, False),
        ("b", None, 1, date(2024, 3, 18), date(2024, 3, 18), 1, True),
    ]


def test_lookup_coverage_distinguishes_unrequested_from_empty(query):
    responses = [
        *[make_lookup_response(1, [{}, {}])] * 2,
        make_lookup_response(2, "[{", dia="2024-04-04"),
    ]
    tickets = [TRIP, TRIP, TRIP | {"origem": "nan"}]
    result_df = query(
        "route_lookup_coverage", rota=tickets, availability_responses=responses
    )
    expected = [(1, 2, "offered"), (1, 0, "nothing_found"), *[(0, 0, "not_asked")] * 12]
    assert [row[3:] for row in values(result_df)] == expected


def test_reconciliation_reports_amounts_inflated_by_join_fanout(query):
    seats = rows("ord_id seat_name", (1, "A"), (1, "A"), (1, "B"))
    amounts = (1, "5"), (1, "5"), (1, "?"), (2, "7"), (None, "7")
    webhooks = make_webhook_rows("order_id amount_disputed", *amounts)
    result_df = query(
        "dispute_join_reconciliation", tickets_all=seats, dispute_hooks=webhooks
    )
    assert values(result_df) == [
        (None, "no_order_id", 1, 0, 0, 0, None, None),
        (1, "matched", 3, 3, 9, 2, 10, 5),
        (2, "unknown_order", 1, 0, 0, 0, None, None),
    ]


def test_profile_detects_columns_that_vary_within_an_order(query):
    seats = rows("ord_id seat_name", (1, "Zé"), (1, "zé"), (2, "Zé"), (2, None))
    profile = {
        row[0]: row[1:]
        for row in values(query("mart_source_profile", tickets_all=seats))
    }
    assert len(profile) == 30 and profile["seat_name"] == (1, 2, 2, 1, 2)
    assert (profile["ord_id"], profile["channel"]) == (
        (0, 2, 2, 0, None),
        (4, 0, 0, 0, None),
    )


def test_out_of_order_webhook_does_not_overwrite_current_state(query):
    won = ("ganha", " 7.5", "2024-04-03 00:00", "2024-04-03")
    opened = ("aberta", "9", "2024-04-01 00:00", "2024-04-01")
    input_columns = "status amount_disputed updated_at received_date"
    webhooks = make_webhook_rows(input_columns, won, won, opened, order_id=1)
    result_df = query("dispute_current_state", dispute_hooks=webhooks)
    output_columns = (
        "hook_id",
        "status",
        "amount",
        "first_received",
        "deliveries",
        "versions",
    )
    assert values(result_df, *output_columns) == [(1, "ganha", 7.5, APRIL_1, 3, 2)]


def test_outcomes_exclude_unresolved_disputes_from_rate_and_median(query):
    disputes = [
        (1, "ganha", "5", 2),
        (2, "perdida", "8", 5),
        (3, "perdida", "1,5", None),
    ]
    disputes += [(4, "aberta", "9", 9)]
    updates = [(*row, day and datetime(2024, 4, day)) for *row, day in disputes]
    webhooks = make_webhook_rows(
        "order_id status amount_disputed updated_at", *updates, received_date=APRIL_1
    )
    result_df = query("dispute_outcomes", dispute_hooks=webhooks)
    assert values(result_df) == [(None, None, 4, 1, 2, pytest.approx(1 / 3), 8, 2.5)]


def test_exposure_includes_days_before_first_webhook(query):
    webhooks = make_webhook_rows(
        "status amount_disputed updated_at", ("aberta", "5", "2024-04-03"), order_id=1
    )
    options = {"days": DayRange(APRIL_1, APRIL_3)}
    result_df = query("dispute_daily_exposure", options, dispute_hooks=webhooks)
    assert values(result_df) == [(APRIL_1, 0, 0), (APRIL_2, 0, 0), (APRIL_3, 1, 5)]


def test_segment_rates_count_each_order_once(query):
    orders = (1, "app"), (1, "web"), (2, "web"), (3, "web"), (4, None)
    seats = rows("ord_id channel", *orders, pay_created_at="2024-04-09 10:00")
    webhooks = make_webhook_rows(
        "order_id kind", (1, "chargeback"), (1, "chargeback"), (2, "consulta")
    )
    result_df = query(
        "chargeback_rate_by_segment", tickets_all=seats, dispute_hooks=webhooks
    )
    assert values(result_df.filter("dimension IN ('all', 'channel')")) == [
        (APRIL_1, "all", None, 4, 2, 1, 0.5),
        (APRIL_1, "channel", None, 1, 0, 0, 0),
        (APRIL_1, "channel", "app", 1, 1, 1, 1),
        (APRIL_1, "channel", "web", 2, 1, 0, 0.5),
    ]


def test_maturation_curve_counts_only_mature_orders(query):
    seats = rows(
        "ord_id pay_created_at", (1, "2024-03-01 23:00"), (2, "2024-03-31 08:00")
    )
    webhooks = make_webhook_rows(
        "order_id received_date", (1, "2024-03-16"), (1, "2024-04-10")
    )
    result_df = query(
        "chargeback_maturation_curve", tickets_all=seats, dispute_hooks=webhooks
    )
    immature = [(days, 0, 0, None) for days in (60, 90, 120, 180)]
    mature = [(7, 2, 0, 0), (15, 2, 1, 0.5), (30, 1, 1, 1)]
    assert values(result_df.drop("pay_month")) == mature + immature


def test_dispute_is_counted_once_on_first_leg_of_order(query):
    legs = (1, "A", "B", "2024-04-01"), (1, "B", "A", "2024-04-05"), (2, "C", "D", None)
    seats = rows("ord_id ori_name des_name res_departure_at", *legs, ope_name="north")
    webhooks = make_webhook_rows(
        "order_id amount_disputed", (1, "90"), (1, "30"), (2, "40")
    )
    result_df = query(
        "top_chargeback_routes", tickets_all=seats, dispute_hooks=webhooks
    )
    assert values(result_df) == [
        ("north", 1, "C - D", 1, 40),
        ("north", 2, "A - B", 1, 30),
    ]


def test_only_trips_after_first_dispute_are_cancellable(query):
    trips = [("A", "2024-04-02 00:00"), *[(name, "2024-04-03 01:59") for name in "AAB"]]
    seats = rows(
        "seat_name res_departure_at", *trips, ord_id=1, ori_name="X", des_name="Y"
    )
    webhooks = make_webhook_rows("received_date", (APRIL_3,), (APRIL_2,), order_id=1)
    result_df = query(
        "disputed_trips_not_travelled", tickets_all=seats, dispute_hooks=webhooks
    )
    assert values(result_df) == [
        (1, datetime(2024, 4, 3, 1, 59), "X - Y", APRIL_2, 2, 25)
    ]


def test_cardholder_is_third_party_without_fuzzy_name_match(query):
    names = [
        (1, "José  Sá", "JOSE SA", None),
        (2, "Ana", "Rui", "Anna"),
        (3, "Ana", "Rui", None),
    ]
    seats = rows(
        "ord_id pay_card_holder_name cus_name seat_name", *names, (4, "--", "Rui", None)
    )
    result_df = query("holder_name_match", tickets_all=seats)
    assert values(result_df) == [
        (1, 0, None, False),
        (2, 3, 1, False),
        (3, 3, None, True),
    ]


def test_agencies_with_equal_revenue_share_a_rank(query):
    sales = [
        (1, "V", "40", "0"),
        (1, "V", "40", "0"),
        (2, "V", "30", "5"),
        (2, "T", "10", "nan"),
    ]
    sales += [(0, "V", "20", None), (0, "V", "9,9", None), (0, "C", "99", None)]
    tickets = rows(
        "agenciaid status tarifa porcentagemdesconto", *sales, empresa="north"
    )
    result_df = query("agency_sales_ranking", rota=tickets).drop("empresa")
    assert values(result_df) == [
        (0, 2, 0, 20, 3, 0.2),
        (1, 1, 0, 40, 1, 0.4),
        (2, 2, 1, 40, 1, 0.4),
    ]


def test_booking_curve_counts_calendar_days(query):
    sale_times = [
        (f"2024-{ts}",)
        for ts in ("04-03 11:00", "04-02 23:00", "03-27 10:00", "03-03 10:00")
    ]
    result_df = query(
        "route_booking_curve",
        rota=rows("datahoravenda", *sale_times, status="V", **TRIP),
    )
    assert values(result_df) == [
        ("1", "2", 3, 1, 1, 1, 0, 1, (11 * 60 + 7 * 24 * 60) / 2)
    ]


def test_load_factor_keeps_unmatched_tickets_and_offers(query):
    sales = (
        ("1", "V", "7"),
        ("2", "V", "7"),
        ("3", "T", "7"),
        ("1", "C", "7"),
        ("1", "V", "8"),
    )
    offer = {name.lower(): value for name, value in OFFER.items()}
    seat_counts = ("7", 40, -1), ("7", 0, 38), ("9", 20, 20)
    result_df = query(
        "departure_load_factor",
        rota=rows("poltrona status servico", *sales, **TRIP),
        disponibilidade_rota=rows(
            "servico poltronastotal poltronaslivres", *seat_counts, **offer
        ),
    )
    assert values(result_df.drop("origem", "destino", "saida")) == [
        ("7", "both", 40, 38, 2, 0.05),
        ("8", "tickets", None, None, 1, None),
        ("9", "offers", 20, 20, 0, 0),
    ]


def test_carriers_are_ranked_by_lower_median_price(query):
    offers = [
        (1, "leito", 50.0, 100.0),
        (1, " LEITO", 90.0, 0.0),
        (1, "LEITO", 0.0, 100.0),
    ]
    offers += [(2, "LEITO", 60.0, 200.0)] * 2
    departures = rows(
        "empresaid classe preco km", *offers, grupoorigemid=1, grupodestinoid=2
    )
    assert values(query("route_price_comparison", disponibilidade_rota=departures)) == [
        (1, 2, "LEITO", 1, 2, 50, 50, 0.5, 1),
        (1, 2, "LEITO", 2, 1, 60, 60, 0.3, 2),
    ]


def make_hourly_lookups(*prices_and_seats: tuple) -> list[dict]:
    """Build hourly lookup responses, starting at 01:00 on the day before the trip."""
    return [
        make_lookup_response(
            hour,
            [
                make_departure(
                    **OFFER, empresaId=1, preco=price, poltronasLivres=free_seats
                )
            ],
            fetched_at=datetime(2024, 4, 2, hour),
        )
        for hour, (price, free_seats) in enumerate(prices_and_seats, 1)
    ]


def test_price_change_is_measured_against_last_non_null_price(query):
    responses = make_hourly_lookups((50, 40), (50, 35), (None, 33), (65, 30))
    result_df = query("departure_price_changes", availability_responses=responses)
    assert values(
        result_df, "response_id", "previous_preco", "preco", "seats_sold"
    ) == [(4, 50, 65, 5)]


def test_sale_joins_to_latest_price_as_of_sale_time(query):
    sales = [
        (n, f"2024-04-02 {time}") for n, time in enumerate(["00:59", "02:00", "03:30"])
    ]
    trip = {"servico": "7", "origem": 1, "destino": 2, "dataHoraViagem": OFFER["saida"]}
    tickets = rows("transacaoId dataHoraVenda", *sales, status="V", tarifa=58, **trip)
    result_df = query(
        "fare_vs_offered_price",
        ticket_responses=[make_ticket_response(1, tickets)],
        availability_responses=make_hourly_lookups(
            (50, 9), (60, 9), (None, 9), (70, 9)
        ),
    )
    fetched_at = datetime(2024, 4, 2, 2)
    assert values(result_df) == [
        ("0", 58, None, None),
        ("1", 58, 60, fetched_at),
        ("2", 58, 60, fetched_at),
    ]
