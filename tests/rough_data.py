"""Generate a synthetic dirty copy of the input tables for tests.

The copy preserves only the tables' guaranteed constraints. It injects nulls, duplicate rows,
and hot keys that account for a third of all rows.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import write_tables
from tripmart import schemas

_NON_NULLABLE_COLUMNS = {
    "tickets_all": {"ord_id"},
    "dispute_hooks": {"hook_id"},
    "ticket_responses": {"response_id", "fetched_at", *schemas.TICKET_REQUEST_KEY},
    "availability_responses": {"response_id", "fetched_at", *schemas.LOOKUP_KEY},
    "rota": {"agenciaid", "usuarioid"},
    "disponibilidade_rota": set(),
    "backfill_requests": {"request_id", "requested_at"},
    "carrier_hosts": set(schemas.CARRIER_HOSTS.names),
    "operator_interfaces": {"interface_id", "operadora", "lookup_url"},
}
_HOT_KEYS = {
    "tickets_all": [
        ("cus_id",),
        schemas.CARD_KEY,
        ("pay_created_at",),
        ("pay_holder_phone",),
    ],
    "dispute_hooks": [schemas.DISPUTE_KEY, ("updated_at",)],
    "ticket_responses": [schemas.TICKET_REQUEST_KEY, ("fetched_at",), ("body",)],
    "availability_responses": [schemas.LOOKUP_KEY, ("fetched_at",), ("body",)],
    "rota": [
        schemas.ROUTE_KEY,
        ("transacaoidoriginal",),
        ("servico", "datahoraviagem", "poltrona"),
    ],
    "disponibilidade_rota": [
        ("servico",),
        ("grupoorigemid",),
        ("grupodestinoid",),
        ("preco",),
    ],
}
_TABLES_WITH_UNIQUE_ROWS = {
    "dispute_hooks",
    "backfill_requests",
    "carrier_hosts",
    "operator_interfaces",
}


def write_dirty_copy(data_dir: str, output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {}
    for name in schemas.TABLES:
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        # Deduplicate first and add duplicates back after mutation, so they remain exact copies.
        rows = list({repr(row): row for row in rows}.values())
        for key_columns in _HOT_KEYS.get(name, ()):
            hot_key_row = rng.choice(
                [row for row in rows if all(_is_populated(row[c]) for c in key_columns)]
            )
            for row in rng.sample(rows, len(rows) // 3):
                row.update({column: hot_key_row[column] for column in key_columns})
        for row in rows:
            for column in row:
                if column not in _NON_NULLABLE_COLUMNS[name] and rng.random() < 0.08:
                    row[column] = rng.choice([None, rng.choice(rows)[column]])
        if name not in _TABLES_WITH_UNIQUE_ROWS:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        tables[name] = rows
    return write_tables(output_dir, **tables)


def _is_populated(value) -> bool:
    return value not in (None, "nan", "None", "[]", "") and value == value
