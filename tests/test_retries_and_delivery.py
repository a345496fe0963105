"""Tests for retrying rejected requests and loading to a database. All tickets are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import create_database_url, create_df, table, values
from tripmart.errors import RowCountError
from tripmart.plans.sales import fact
from tripmart.sources.database import DELIVERY_TABLE, Database
from tripmart.sources.warehouse import Table

RUN_LABEL = "daily 2024-04-02"


def test_append_once_recovers_from_partial_write_without_duplicates(spark, monkeypatch):
    target = Database(spark, create_database_url(spark), schema="bi")
    original_append = Database.append
    texts = [None, "", " São 😀 ", "x" * 40_000]
    df = create_df(
        spark, "text at", [(text, datetime(2024, 4, 1, 0, 0, 0, 1)) for text in texts]
    )
    target.append_once("t", df, "first night")

    def append_partial_then_exit(database, name, batch_df):
        original_append(database, name, batch_df.limit(2))
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Database, "append", append_partial_then_exit)
        target.append_once("t", df, "second night")
    for _ in range(2):
        target.append_once("t", df, "second night")
    assert values(target.read("t"), "text", "at") == values(df.union(df))
    assert values(target.read(DELIVERY_TABLE), "row_count") == [4, 4]


def test_publish_sales_casts_types_and_reports_unparseable_values(
    spark, warehouse, monkeypatch
):
    trip = {
        "servico": "7",
        "origem": "1",
        "destino": "2",
        "datahoraviagem": "02/03/2024 10:00",
    }
    ticket = trip | {
        "transacaoid": "9",
        "tarifa": " 12,5 ",
        "pedagio": "free",
        "outros": "nan",
    }
    tickets_df = table(
        spark, "rota", *[ticket | {"datahoravenda": "2024-02-30 10:00"}] * 2
    )
    departure = {
        "servico": "7",
        "grupoorigemid": 1,
        "grupodestinoid": 2,
        "saida": "2024-03-02 10:00",
    }
    offers = [
        departure,
        departure | {"empresaid": 3, "km": 0.0},
        departure | {"empresaid": 3, "km": 80.0},
    ]
    departures_df = table(spark, "disponibilidade_rota", *offers)
    sales_df = fact.publish_sales(tickets_df, departures_df, warehouse)
    assert values(
        sales_df, "sold_at", "departs_at", "tarifa", "has_departure", "empresaid", "km"
    ) == [(None, datetime(2024, 3, 2, 10), Decimal("12.50"), True, 3, 80)]
    assert values(warehouse.read(fact.UNREADABLE_VALUES)) == [
        ("9", "datahoravenda", "2024-02-30 10:00"),
        ("9", "pedagio", "free"),
    ]
    monkeypatch.setattr(fact, "typed_sales", lambda *_: sales_df.union(sales_df))
    with pytest.raises(RowCountError):
        fact.publish_sales(tickets_df, departures_df, warehouse)
    assert warehouse.read(fact.SALES_TABLE).count() == 1
