"""Helpers for building small tables and for comparing results with reference SQL."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import schemas
from tripmart.sources.warehouse import Warehouse


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from dicts. Omitted columns are null; dates and times may be strings."""
    rows, schema = list(rows), to_arrow_schema(schemas.TABLES[name])
    assert all(set(row) <= set(schema.names) for row in rows), "unknown column"
    columns = [
        pa.array([row.get(field.name) for row in rows]).cast(field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), schemas.TABLES[name])


def create_df(
    spark: SparkSession, column_names: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if exactly one column is specified."""
    rows = sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def get_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    """Return the modification time of every path under the warehouse directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(warehouse.folder.uri).rglob("*")
    }


@contextmanager
def unreadable(warehouse: Warehouse, pattern: str) -> Iterator[None]:
    """Temporarily corrupt warehouse files matching ``pattern`` so any job that reads one fails."""
    contents = {
        file: file.read_bytes() for file in Path(warehouse.folder.uri).glob(pattern)
    }
    assert contents, f"no file matches {pattern}"
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def create_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded, in-memory Derby database."""
    no_log_file = "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    spark.sparkContext.setSystemProperty(*no_log_file)
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def make_ticket_response(
    response_id: int, records: list | str | None, **overrides
) -> dict:
    """Build a ticket response log row, defaulting to carrier 1, service 10 on 2024-04-01."""
    return {
        "response_id": response_id,
        "empresa_id": 1,
        "servico": "10",
        "trip_date": "2024-04-01",
        "fetched_at": "2024-04-02 04:00",
        "status_code": 200,
        "body": json.dumps(records) if isinstance(records, list) else records,
        **overrides,
    }


def make_lookup_response(
    response_id: int, records: list | str | None, **overrides
) -> dict:
    """Build a departure response log row, defaulting to the route from 1 to 2 on 2024-04-03."""
    return {
        "response_id": response_id,
        "origem": "1",
        "destino": "2",
        "dia": "2024-04-03",
        "fetched_at": "2024-04-02 05:00",
        "body": json.dumps(records) if isinstance(records, list) else records,
        **overrides,
    }


def make_departure(**fields) -> dict:
    """Build a departure record with all required fields. Omitted fields are null."""
    return {**dict.fromkeys(schemas.DEPARTURE_FIELDS), **fields}


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    dtypes = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert dtypes[0] == dtypes[1], f"columns differ: {set(dtypes[0]) ^ set(dtypes[1])}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if got != wanted:
            assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(zip(*arrow_table.to_pydict().values()), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (1, value) if value == value else (2,)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
