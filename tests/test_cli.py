from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, create_database_url, values
from tripmart.cli import main
from tripmart.sources.database import Database


@pytest.fixture
def run(small_data, warehouse):
    def run_cli(*args: str) -> int:
        return main([*args, "--data", small_data, "--warehouse", warehouse.folder.uri])

    return run_cli


def test_daily_runs_and_backfill_write_to_same_warehouse(run, warehouse, capsys):
    assert run("ingest", "--run-date", "2024-4-2", "--tickets-only") == 0
    assert run("ingest", "--run-date", "2024-04-02", "--through", "2024-04-03") == 0
    assert run("backfill", "--tickets", "2024-04-05", "2024-04-06") == 0
    assert main(["loads", "rota", "--warehouse", warehouse.folder.uri]) == 0
    labels = [line.split("\t")[2] for line in capsys.readouterr().out.splitlines()]
    assert labels == [
        "daily 2024-04-02",
        "daily 2024-04-03",
        "backfill 2024-04-05..2024-04-06",
    ]
    assert warehouse.read("ingest_runs").count() == 2
    assert main(["run", "route_daily_revenue", "--data", warehouse.folder.uri]) == 0
    assert "2024-04-05" in capsys.readouterr().out


def test_mart_is_rebuilt_published_exported_and_copied(spark, run, warehouse, tmp_path):
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("made-up secret\n")
    url = create_database_url(spark)
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": url}))
    warehouse_args = ["--warehouse", warehouse.folder.uri]
    assert run("mart") == 0
    assert (
        main(["publish", "--secret-file", str(tmp_path / "secret"), *warehouse_args])
        == 0
    )
    assert (
        main(
            [
                "export",
                "base_main_public",
                "--target",
                str(config_path),
                *warehouse_args,
            ]
        )
        == 0
    )
    database_args = ["--source", str(config_path), "--target", str(config_path)]
    query = "SELECT COUNT(*) AS n FROM base_main_public"
    assert main(["copy", *database_args, "--query", query, "--table", "sizes"]) == 0
    assert values(Database(spark, url).read("sizes"), "n") == [
        warehouse.read("base_main").count()
    ]


def test_stream_resumes_from_checkpoint(run, warehouse):
    assert (
        run("stream", "stream_dispute_state")
        == run("stream", "stream_dispute_state")
        == 0
    )
    assert len(warehouse.table("disputes_live").loads()) == 1


def test_query_accepts_parameters_and_writes_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "out")
    days_param = "days=2024-05-01..2024-05-03"
    assert (
        main(
            [
                "run",
                "ticket_request_plan",
                "--data",
                small_data,
                "--set",
                days_param,
                "--out",
                output_path,
            ]
        )
        == 0
    )
    assert {
        day.day for day in values(spark.read.parquet(output_path), "trip_date")
    } == {1, 2, 3}


@pytest.mark.parametrize(
    "words, message",
    [
        (["ingest", "--run-date", "ontem"], "'ontem' is not a date"),
        (["score", "--out", "unused"], "no risk model has been trained"),
        (["fetch", "--run-date", "2024-04-02"], "needs --credentials"),
        (["run", "service_catalog", "--set", "colour=red"], "no parameter 'colour'"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, capsys, words, message):
    assert run(*words) == 1
    assert message in capsys.readouterr().err


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "seat_double_sales" in capsys.readouterr().out


def test_scan_query_runs_custom_sql_and_casts_columns_to_float(
    spark, small_data, capsys
):
    scan_args = [
        "run",
        "scan_query",
        "--data",
        small_data,
        "--set",
        "sql=SELECT '1e1' a FROM {rota}",
    ]
    assert main(scan_args) == 0 and "1e1" in capsys.readouterr().out
    assert (
        main([*scan_args, "--set", "as_float=a,b"]) == 0
        and "10.0" in capsys.readouterr().out
    )


def test_nightly_run_and_retry_export_each_row_exactly_once(
    spark, run, warehouse, tmp_path
):
    url = create_database_url(spark)
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": url, "schema": "bi"}))
    nightly_args = ("night", "--run-date", "2024-04-02")
    target_args = ("--target", str(config_path))
    assert (
        run(*nightly_args, *target_args)
        == run("retry", "--run", "daily 2024-04-02", *target_args)
        == 0
    )
    assert run(*nightly_args, *target_args) == 0
    export_args = [
        "export",
        "rota",
        "--run",
        "daily 2024-04-02",
        "--warehouse",
        warehouse.folder.uri,
    ]
    assert main([*export_args, *target_args]) == 0
    for name in ("rota", "disponibilidade_rota", "base_main"):
        exported_df = Database(spark, url, schema="bi").read(name).drop("delivery_id")
        assert_same_rows(exported_df, warehouse.read(name))
