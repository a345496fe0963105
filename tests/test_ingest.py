"""Tests for daily ingestion on small logs. Passengers and malformed bodies are synthetic."""

from __future__ import annotations

import dataclasses

import pytest

from tests.support import (
    table,
    make_ticket_response,
    values,
)
from tripmart.plans.ingest.answers import LoggedAnswers
from tripmart.plans.ingest.requests import known_services
from tripmart.plans.ingest.retries import request_outcomes
from tripmart.sources.api import CallPolicy
from tripmart.sources.warehouse import Table

RUN_DATE = "2024-04-02"
TICKET = {
    "nomePassageiro": "A",
    "origem": 1,
    "destino": 2,
    "servico": "10",
    "status": "V",
}


class UnreachableSource(LoggedAnswers):
    def ticket_answers(self, *args):
        raise ConnectionError("the ticket interface is down")


def test_known_services_uses_carrier_of_earliest_departure(spark):
    departures = [("7", 2, "2024-03-01"), ("7", 1, "2024-03-02"), ("7", 0, None)]
    departures += [
        ("8", None, "2024-03-01"),
        ("8", 5, "2024-03-02"),
        (None, 3, "2024-03-01"),
    ]
    rows = [
        dict(zip(["servico", "empresaid", "datacorrida"], row)) for row in departures
    ]
    assert values(known_services(table(spark, "disponibilidade_rota", *rows))) == [
        ("7", 2),
        ("8", None),
    ]


def test_retries_stop_at_first_terminal_response(spark):
    status_sequences = {
        "ok": [429, 200, 500],
        "error": [500, None, 200],
        "refused": [429, 429, 503, 200],
    }
    responses = [
        make_ticket_response(
            10 * n + attempt, [TICKET], servico=service, status_code=status
        )
        for n, (service, statuses) in enumerate(status_sequences.items())
        for attempt, status in enumerate(statuses)
    ]
    outcomes_df = request_outcomes(
        table(spark, "ticket_responses", *responses, *responses), CallPolicy(attempts=3)
    )
    assert values(
        outcomes_df, "servico", "outcome", "attempts", "pause_seconds", "records"
    ) == [
        ("error", "error", 2, 240, 0),
        ("ok", "ok", 2, 240, 1),
        ("refused", "refused", 3, 720, 0),
    ]
