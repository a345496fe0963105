"""Tests for Parquet, catalog and JDBC sources (embedded Derby, private to the test process)."""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    create_database_url,
    get_executed_plan,
    create_df,
    table,
    values,
    write_tables,
)
from tripmart.errors import MissingTableError, ParameterError
from tripmart.plans.mart.rows import AMOUNT_AS_FLOAT
from tripmart.sources.database import Database, copy_query
from tripmart.sources.tables import CatalogTables, ParquetTables

DAYS = [
    (date(2024, 3, 21), 1),
    (date(2024, 3, 21), 1),
    (date(2024, 3, 22), 2),
    (None, 3),
]


@pytest.fixture(params=["catalog", "database"])
def store(request, spark):
    if request.param == "database":
        return Database(spark, create_database_url(spark), schema="bi")
    schema = f"bi_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {schema}")
    return CatalogTables(spark, schema)


def test_append_creates_table_and_replace_overwrites_it(spark, store):
    assert store.read_if_exists("trips") is None
    with pytest.raises(MissingTableError, match="trips"):
        store.read("trips")
    for _ in range(2):
        store.append("trips", create_df(spark, "datacorrida n", DAYS))
    assert store.read_trip_date("trips").count() == 8
    assert values(store.read_trip_date("trips", "2024-3-21"), "n") == [1, 1, 1, 1]
    assert "EqualTo(datacorrida,2024-03-22)" in get_executed_plan(
        store.read_trip_date("trips", "2024-03-22")
    )
    store.replace("trips", create_df(spark, "name", [("only",)]))
    assert values(store.read("trips")) == [("only",)]


def test_parquet_source_distinguishes_missing_empty_and_corrupt_tables(spark, tmp_path):
    source = ParquetTables(spark, write_tables(tmp_path))
    assert source.read_trip_date("no_such_table", "2024-03-21") is None
    assert (
        len(source.read_trip_date("disponibilidade_rota", "2024-03-21").columns) == 21
    )
    with pytest.raises(ParameterError):
        source.read_trip_date("disponibilidade_rota", "2024-03-21' OR '1'='1")
    (tmp_path / "damaged.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="damaged.parquet"):
        source.read_if_exists("damaged")


def test_read_if_exists_raises_when_database_is_unreachable(spark):
    with pytest.raises(Exception, match="not found"):
        Database(
            spark, create_database_url(spark).removesuffix(";create=true")
        ).read_if_exists("trips")


def test_partitioned_jdbc_read_returns_all_rows(spark):
    database = Database(
        spark, create_database_url(spark), connections=4, split_columns={"t": "ord_id"}
    )
    df = create_df(spark, "Ord_Id", [(None,), *[(n * n,) for n in range(50)]])
    database.append("t", df)
    assert database.read("t").rdd.getNumPartitions() == 4
    assert_same_rows(database.read("t"), df.toDF("ord_id"))
    database.replace("t", df.limit(0), keep_definition=True)
    assert database.read("t").count() == 0


def test_copy_query_preserves_values_and_is_idempotent(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    webhooks_df = table(
        spark,
        "dispute_hooks",
        {
            "hook_id": 1,
            "order_id": 1,
            "amount_disputed": " 1e2 ",
            "kind": "",
            "updated_at": timestamp,
        },
        {"hook_id": 2, "order_id": 1, "amount_disputed": "12,50", "reason": " não 🚌 "},
        {"hook_id": 3, "order_id": 2, "received_date": "1900-01-01"},
        {"hook_id": 4, "amount_disputed": "lost"},
    )
    source = Database(spark, create_database_url(spark))
    target = Database(spark, create_database_url(spark))
    source.append("hooks", webhooks_df)
    sql = 'SELECT * FROM hooks WHERE "order_id" IS NOT NULL'
    for _ in range(2):
        assert copy_query(
            source, sql, target, "copied", AMOUNT_AS_FLOAT, "hook_id"
        ) == (3, 1)
    assert values(target.read("copied"), "valor_do_cbk") == [None, None, 100.0]
    assert_same_rows(
        target.read("copied"), AMOUNT_AS_FLOAT.apply(webhooks_df.filter("hook_id < 4"))
    )
    with pytest.raises(Exception, match="divide by zero"):
        copy_query(
            source, 'SELECT 1 / ("hook_id" - 4) AS n FROM hooks', target, "copied"
        )
    assert target.read("copied").count() == 3


def test_replace_retries_after_duplicate_insert(spark, monkeypatch):
    database = Database(spark, create_database_url(spark))
    original_save = DataFrameWriter.save
    pending_duplicates = [1]

    def save_twice_on_first_call(writer):
        original_save(writer)
        if pending_duplicates and pending_duplicates.pop():
            original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    database.replace("t", spark.range(5))
    assert database.read("t").count() == 5 and not pending_duplicates
