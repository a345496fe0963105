"""Small synthetic tables with low-cardinality columns drawn from edge-case values.

This produces frequent key collisions, ties, and rows exactly on the queries' window boundaries.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables
from tripmart import schemas

_BASE_DATETIMES = [datetime(2023, 12, 31), datetime(2024, 3, 10), datetime(2024, 4, 1)]
_MINUTE_OFFSETS = [
    0,
    29,
    30,
    60,
    150,
    240,
    241,
    360,
    1410,
    1439,
    1440,
    1470,
    1679,
    4320,
    10080,
]
_BOUNDARY_TIMESTAMPS = [
    start + timedelta(minutes=minutes)
    for start in _BASE_DATETIMES
    for minutes in _MINUTE_OFFSETS
]
_JITTERED_TIMESTAMPS = [
    ts + timedelta(microseconds=offset)
    for ts in _BOUNDARY_TIMESTAMPS
    for offset in (0, 0, 1, -1)
]
_TIMESTAMP_STRINGS = [f"{ts:%Y-%m-%d %H:%M}" for ts in _BOUNDARY_TIMESTAMPS[15:]]
_TIMESTAMP_STRINGS += ["2024-02-30 10:00", "10/03/2024 00:00", "2024-03-10 0:30", "nan"]
_DAYS = sorted(
    {ts.date() for ts in _BOUNDARY_TIMESTAMPS}
    | {date(2024, 4, d) for d in (15, 17, 18)}
)
_DAYS += [date(2024, 3, 18), date(2024, 3, 19), date(2024, 3, 21)]
_BIRTHDAYS = [date(1900, 1, 1), date(1984, 4, 1), date(1999, 4, 2)]
_MONEY = [
    "10",
    "10.0",
    " 10.00 ",
    "-5.5",
    "0",
    "-0",
    "1e1",
    "10,5",
    "1.234",
    "",
    "NaN",
    "None",
]
_NAMES = ["José Lima", "JOSÉ  LIMA", "jose lim", "Ana", "ANA-", "123", "", "nan"]
_LOCATION_IDS = ["1", "2", "10"]
_TRANSACTION_IDS = [str(number) for number in range(120)]
_RAW_DATE_STRINGS = [
    "2024-4-1",
    "2024-04-02",
    "2024-03-30",
    "2024-02-30",
    " 2024-04-01",
    "0000-1-1",
    "",
]

_VALUES_BY_TYPE = {
    schemas.TEXT: ["a", "a", "a", "B", "é", "😀", "Ａ", "", "None"],
    schemas.LONG: [1, 2, 10],
    schemas.INT: [-1, 0, 40, 44],
    schemas.DOUBLE: [
        0.0,
        -1.0,
        50.5,
        80.0,
        80.0,
        120.25,
        math.nan,
        math.inf,
        -math.inf,
    ],
    schemas.DATE: _DAYS,
    schemas.TIMESTAMP_NTZ: _JITTERED_TIMESTAMPS,
}
_VALUES_BY_COLUMN_GROUP = {
    "ord_id order_id": list(range(300)),
    "cus_id": list(range(150)),
    "cus_email pay_holder_phone": [
        f"{prefix}{n}" for n in range(900) for prefix in ("x", " X")
    ]
    + [" "],
    "pay_bin": ["1", "12"],
    "pay_last_4": ["23", "3", *[None] * 6],
    "cus_birthdate pay_holder_birthdate": _BIRTHDAYS,
    "cus_name seat_name pay_card_holder_name": _NAMES,
    "ori_state des_state": ["SP", "SP", "sp", "S_", "%", "", "S\\P", "S\\_"],
    "dispute_created_at": _BOUNDARY_TIMESTAMPS[-4:],
    "amount_disputed tarifa porcentagemdesconto": _MONEY,
    "kind": ["chargeback", "consulta"],
    "saida chegada datahoravenda datahoraviagem": _TIMESTAMP_STRINGS,
    "origem destino servico": _LOCATION_IDS,
    "transacaoid": _TRANSACTION_IDS,
    "transacaoidoriginal": ["nan"] * 400
    + _TRANSACTION_IDS[::2]
    + ["7.0", "9.0.0", "999"],
    "poltrona empresa": ["1"],
    "classe": ["leito", " LEITO", ""],
    "data_inicio data_fim": _RAW_DATE_STRINGS,
    "status_code": [200] * 6 + [429, 503],
    "trip_date dia": [date(2024, 4, day) for day in (1, 1, 2, 3, 3, 4)],
    "fetched_at": [
        datetime(2024, 4, day, 0, minute)
        for day in (1, 2, 2, 3)
        for minute in (0, 29, 30)
    ],
}
_VALUES_BY_COLUMN = {
    name: pool
    for names, pool in _VALUES_BY_COLUMN_GROUP.items()
    for name in names.split()
}
_TICKET_STATUSES = ["V", "V", "T", "C", "v"]
_DISPUTE_STATUSES = [
    "aberta",
    "aguardando_resposta",
    "em_analise",
    "ganha",
    "perdida",
    "cancelada",
]
_IDS = [7, 7.0, -3.7, "2e3", " 5 ", "nan", "-inf", "", "abc", "1e30", True, {"id": 1}]
_BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "[1]",
    "[{},null]",
    '{"a":1}',
    '[{"a":',
    "<html>",
]


def write_high_collision_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_row(schema, non_null_columns=(), **pool_overrides) -> dict:
        def sample_value(name: str, data_type):
            pool = (
                pool_overrides.get(name)
                or _VALUES_BY_COLUMN.get(name)
                or _VALUES_BY_TYPE[data_type]
            )
            return (
                rng.choice(pool)
                if name in non_null_columns or rng.random() > 0.1
                else None
            )

        return {
            column.name: sample_value(column.name, column.dataType) for column in schema
        }

    def generate_responses(
        schema, non_null_columns, fields, templates: list[dict]
    ) -> list[dict]:
        def generate_record() -> dict:
            base, alternate = rng.choices(templates, k=2)
            merged = {
                f: (alternate if rng.random() < 0.1 else base)[f.lower()]
                for f in fields
            }
            return {
                name: value for name, value in merged.items() if rng.random() > 0.01
            }

        def generate_body() -> str | None:
            if rng.random() < 0.15:
                return rng.choice(_BAD_BODIES)
            records = [generate_record() for _ in range(rng.randint(1, 4))]
            return json.dumps(records, default=str, separators=(",", ":"))

        non_null_columns = [*non_null_columns, "fetched_at"]
        return [
            generate_row(schema, non_null_columns)
            | {"response_id": n, "body": generate_body()}
            for n in range(300)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    prices = [50.5, 80, "80.0", "sob consulta", "Infinity"]
    fixed_departure = _TIMESTAMP_STRINGS[:1]
    ticket_pools = {
        "agenciaid": _IDS,
        "usuarioid": _IDS,
        "datahoraviagem": fixed_departure,
    }
    offer_pools = {
        "preco": prices,
        "precooriginal": prices,
        "km": prices,
        "saida": fixed_departure,
    }
    tickets = [
        generate_row(schemas.TICKETS, status=_TICKET_STATUSES, **ticket_pools)
        for _ in range(25)
    ]
    offers = [
        generate_row(schemas.DEPARTURES, rutaid=[1, "+1", 1.5], **offer_pools)
        for _ in range(25)
    ]
    return write_tables(
        output_dir,
        tickets_all=add_duplicates(
            [generate_row(schemas.SEATS, ["ord_id"]) for _ in range(450)]
        ),
        dispute_hooks=[
            generate_row(
                schemas.NOTIFICATIONS,
                order_id=range(0, 320, 7),
                status=_DISPUTE_STATUSES,
            )
            | {"hook_id": hook_id}
            for hook_id in range(500)
        ],
        ticket_responses=add_duplicates(
            generate_responses(
                schemas.TICKET_RESPONSES,
                schemas.TICKET_REQUEST_KEY,
                schemas.TICKET_FIELDS,
                tickets,
            )
        ),
        availability_responses=add_duplicates(
            generate_responses(
                schemas.LOOKUP_RESPONSES,
                schemas.LOOKUP_KEY,
                schemas.DEPARTURE_FIELDS,
                offers,
            )
        ),
        rota=add_duplicates(
            [
                generate_row(
                    schemas.TICKETS, ["agenciaid", "usuarioid"], status=_TICKET_STATUSES
                )
                for _ in range(600)
            ]
        ),
        disponibilidade_rota=add_duplicates(
            [generate_row(schemas.DEPARTURES) for _ in range(600)]
        ),
        backfill_requests=[
            generate_row(schemas.BACKFILL_REQUESTS, ["requested_at"])
            | {"request_id": request_id}
            for request_id in range(150)
        ],
        carrier_hosts=[
            {
                "empresa_id": carrier_id,
                "operadora": "one",
                "host": "https://one.example",
            }
            for carrier_id in (1, 2)
        ],
    )
