"""Run the ticket seller's jobs and reports on Spark."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tripmart.catalog import all_queries
from tripmart.errors import MissingTableError, ParameterError, TripmartError
from tripmart.functions.dates import DayRange
from tripmart.functions.numbers import parse_double
from tripmart.operators.columns import TypeOverride
from tripmart.plans.ingest.answers import LOOKUP_LOG, TICKET_LOG, LoggedAnswers
from tripmart.plans.ingest.job import Ingest
from tripmart.plans.ingest.live import LiveAnswers
from tripmart.plans.ingest.requests import requested_services
from tripmart.plans.ingest.stages import DEPARTURE_TABLE, OPERATOR_TICKET_TABLE
from tripmart.plans.mart import jobs as mart_jobs
from tripmart.plans.models.risk import score_with_saved_model
from tripmart.plans.nightly import run_night
from tripmart.session import build_session
from tripmart.sources.api import ApiClient, CallPolicy, CredentialsFile
from tripmart.sources.base import TableSource
from tripmart.sources.database import Database, copy_query
from tripmart.sources.tables import CatalogTables, ParquetTables
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.runner import Streams


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except TripmartError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(options: Namespace) -> None:
    """Load yesterday's tickets and tomorrow's departures."""
    job = _create_ingest_job(options)
    if options.all_operators:
        job.daily_operator_tickets(
            options.run_date, _create_source(options).read_checked("carrier_hosts")
        )
    elif options.tickets_only:
        job.daily_tickets(options.run_date)
    else:
        job.catch_up(options.run_date, options.through or options.run_date)


def _backfill(options: Namespace) -> None:
    """Load the tickets, and optionally the departures, of ranges of days."""
    job = _create_ingest_job(options)
    ticket_days = DayRange.of(*options.tickets)
    if options.departures:
        job.backfill(ticket_days, DayRange.of(*options.departures), options.name)
    else:
        job.backfill_tickets(ticket_days.first, ticket_days.last, options.name)


def _retry(options: Namespace) -> None:
    """Ask again for the rejected requests of a finished load, and append the tickets it lacks."""
    job = _create_ingest_job(options)
    per_operator = job.warehouse.table(OPERATOR_TICKET_TABLE).find(options.run)
    hosts = (
        _create_source(options).read_checked("carrier_hosts") if per_operator else None
    )
    job.retry_rejects(options.run, hosts)


def _fetch(options: Namespace) -> None:
    """Call the operators' interfaces for one or more run dates and only log their answers."""
    if not options.credentials:
        raise ParameterError("calling the interfaces needs --credentials")
    departures = _create_source(options).read_checked(DEPARTURE_TABLE)
    days = DayRange.of(options.run_date, options.through)
    _create_live_response_source(options).fetch(
        departures, days.shifted(-1), days.shifted(1), options.name
    )


def _mart(options: Namespace) -> None:
    """Rebuild the anti-fraud table, or merge the arrivals of a period into it."""
    source = _create_source(options)
    warehouse = _create_warehouse(options)
    if not (options.since or options.until):
        mart_jobs.rebuild_mart(
            source, warehouse, options.strict, _create_target_database(options)
        )
    elif options.strict or options.target:
        raise ParameterError("--strict and --target apply to a whole rebuild only")
    else:
        mart_jobs.merge_load(source, warehouse, options.since, options.until)


def _night(options: Namespace) -> None:
    """Do a run date's load and then rebuild the anti-fraud table."""
    run_night(_create_ingest_job(options), _create_source(options), options.run_date)


def _publish(options: Namespace) -> None:
    """Publish the anti-fraud table without personal data."""
    warehouse = _create_warehouse(options)
    secret = options.secret_file.read_text().strip()
    mart_jobs.publish_public_mart(
        warehouse.read(mart_jobs.MART_TABLE), warehouse, secret
    )


def _score(options: Namespace) -> None:
    """Score all orders with the saved risk model, without training."""
    seats = _create_source(options).read_checked("tickets_all")
    score_with_saved_model(seats, _create_warehouse(options)).write.parquet(options.out)


def _export(options: Namespace) -> None:
    """Replace a database table with a warehouse table, or append one run's rows to it."""
    table = _create_warehouse(options).table(options.table)
    database = _create_database(options.target)
    if not options.run:
        database.replace(options.table, table.read(), options.keep_definition)
    elif load := table.find(options.run):
        database.append_once(options.table, table.read_load(load), options.run)
    else:
        raise ParameterError(f"table {options.table} has no run {options.run!r}")


def _loads(options: Namespace) -> None:
    """Show a warehouse table's loads, with their labels and counts."""
    table = _create_warehouse(options).table(options.table)
    live = {load.number for load in table.live_loads()}
    for load in table.loads():
        state = "live" if load.number in live else "superseded"
        print(
            load.load_id,
            state,
            load.label or "-",
            load.row_count,
            load.report,
            sep="\t",
        )


def _copy(options: Namespace) -> None:
    """Replace a table of one database with the result of a query on another."""
    override = (
        TypeOverride(*options.as_float, parse_double) if options.as_float else None
    )
    source = _create_database(options.source)
    target = _create_database(options.target)
    copy_query(
        source, options.query, target, options.table, override, options.split_column
    )


def _stream(options: Namespace) -> None:
    """Run a stream over the files that arrive in the data folder."""
    streams = Streams(
        _create_warehouse(options), options.every, options.files_per_batch
    )
    all_queries()[options.query](_spark(), options.data, streams)


def _run(options: Namespace) -> None:
    """Run a query on a folder of Parquet tables, and show or write its result."""
    query = all_queries()[options.query]
    parameters = dict(_parse_parameter(query, setting) for setting in options.set)
    if options.warehouse:
        if "warehouse" not in inspect.signature(query).parameters:
            raise ParameterError(f"{options.query} takes no --warehouse")
        parameters["warehouse"] = _create_warehouse(options)
    result = query(_spark(), options.data, **parameters)
    if result is None:
        raise MissingTableError(f"the table that {options.query} reads does not exist")
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


def _list(options: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _parse_parameter(query: Callable, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    readers = {
        "str": str,
        "int": int,
        "DayRange": lambda days: DayRange.of(*days.split("..", 1)),
        "Sequence[str]": lambda items: items.split(","),
    }
    kind = query.__annotations__.get(name, "").removesuffix(" | None")
    if kind not in readers or name == "data_dir":
        raise ParameterError(
            f"{query.__name__} has no parameter {name!r} that --set can give"
        )
    return name, readers[kind](text)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(), options.warehouse)


def _create_database(settings_file: str) -> Database:
    return Database(_spark(), **json.loads(Path(settings_file).read_text()))


def _create_target_database(options: Namespace) -> Database | None:
    return _create_database(options.target) if options.target else None


def _create_source(options: Namespace) -> TableSource:
    kind, _, place = options.data.partition(":")
    if kind == "database":
        return _create_database(place)
    if kind == "catalog":
        return CatalogTables(_spark(), place)
    return ParquetTables(_spark(), options.data)


def _create_live_response_source(options: Namespace) -> LiveAnswers:
    policy = CallPolicy(
        attempts=options.attempts,
        connections=options.connections,
        calls_per_second=options.calls_per_second,
    )
    client = ApiClient(CredentialsFile(options.credentials), policy)
    source = _create_source(options)
    hosts, interfaces = map(
        source.read_checked, ("carrier_hosts", "operator_interfaces")
    )
    return LiveAnswers(client, hosts, interfaces, _create_warehouse(options))


def _create_ingest_job(options: Namespace) -> Ingest:
    source = _create_source(options)
    if options.credentials:
        answers = _create_live_response_source(options)
    else:
        lookup_log = source.read_checked_if_exists(LOOKUP_LOG)
        answers = LoggedAnswers(source.read_checked(TICKET_LOG), lookup_log)
    earlier = source.read_checked_if_exists(DEPARTURE_TABLE)
    starting = None
    if options.start_from_requests:
        starting = requested_services(source.read_checked("backfill_requests"))
    return Ingest(
        _create_warehouse(options),
        answers,
        earlier,
        starting,
        options.strict,
        _create_target_database(options),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    data, warehouse, live, writing, load = (
        ArgumentParser(add_help=False) for _ in range(5)
    )

    def command(
        function: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = function.__name__.lstrip("_")
        text = function.__doc__
        added = commands.add_parser(name, parents=shared, help=text, description=text)
        added.set_defaults(command=function)
        return added

    data.add_argument(
        "--data",
        required=True,
        help="input tables: FOLDER, catalog:SCHEMA or database:FILE.json",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the written tables"
    )
    live.add_argument(
        "--credentials", help="JSON file on the executors; makes the calls live"
    )
    live.add_argument("--attempts", type=int, default=CallPolicy.attempts)
    live.add_argument("--connections", type=int, default=CallPolicy.connections)
    live.add_argument(
        "--calls-per-second", type=float, default=CallPolicy.calls_per_second
    )
    writing.add_argument(
        "--target", metavar="FILE.json", help="database to deliver the rows to"
    )
    writing.add_argument(
        "--strict", action="store_true", help="stop rather than quarantine"
    )
    load.add_argument(
        "--start-from-requests",
        action="store_true",
        help="without a departure table, take the services from the staff requests",
    )

    ingest = command(_ingest, data, warehouse, writing, load, live)
    ingest.add_argument("--run-date", required=True)
    scope = ingest.add_mutually_exclusive_group()
    scope.add_argument("--through", metavar="DATE", help="catch up until this run date")
    scope.add_argument("--tickets-only", action="store_true")
    scope.add_argument(
        "--all-operators", action="store_true", help="every carrier's tickets only"
    )

    backfill = command(_backfill, data, warehouse, writing, load, live)
    backfill.add_argument(
        "--tickets", nargs=2, required=True, metavar=("FIRST", "LAST")
    )
    backfill.add_argument("--departures", nargs=2, metavar=("FIRST", "LAST"))
    backfill.add_argument(
        "--name", default="backfill", help="a new name repeats a finished range"
    )

    retry = command(_retry, data, warehouse, writing, load, live)
    retry.add_argument("--run", required=True, help="such as 'daily 2024-04-02'")

    command(_night, data, warehouse, writing, load, live).add_argument(
        "--run-date", required=True
    )

    fetch = command(_fetch, data, warehouse, live)
    fetch.add_argument("--run-date", required=True)
    fetch.add_argument(
        "--through", metavar="DATE", help="also the run dates until this one"
    )
    fetch.add_argument(
        "--name", default="fetch", help="a new name repeats calls that are logged"
    )

    mart = command(_mart, data, warehouse, writing)
    mart.add_argument(
        "--since", metavar="DATE", help="merge what arrived from this day on"
    )
    mart.add_argument(
        "--until", metavar="DATE", help="merge what arrived before this day"
    )

    command(_publish, warehouse).add_argument("--secret-file", type=Path, required=True)

    score = command(_score, data, warehouse)
    score.add_argument(
        "--out", required=True, help="new folder to write the scores to, as Parquet"
    )

    export = command(_export, warehouse)
    export.add_argument("table")
    export.add_argument("--target", required=True, metavar="FILE.json")
    export.add_argument(
        "--run", help="append only this run, such as 'daily 2024-04-02'"
    )
    export.add_argument(
        "--keep-definition", action="store_true", help="keep the table's grants"
    )

    command(_loads, warehouse).add_argument("table")

    copy = command(_copy)
    copy.add_argument("--source", required=True, metavar="FILE.json")
    copy.add_argument("--query", required=True)
    copy.add_argument("--target", required=True, metavar="FILE.json")
    copy.add_argument("--table", required=True)
    copy.add_argument("--as-float", nargs=2, metavar=("COLUMN", "NEW_NAME"))
    copy.add_argument(
        "--split-column", help="integer column by which to read in parallel"
    )

    names = list(all_queries())
    stream = command(_stream, warehouse)
    stream.add_argument(
        "query", choices=[name for name in names if name.startswith("stream_")]
    )
    stream.add_argument("--data", required=True, metavar="FOLDER")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    run = command(_run)
    run.add_argument("query", choices=names, metavar="query")
    run.add_argument("--data", required=True, metavar="FOLDER")
    run.add_argument("--warehouse", help="default: a new trial warehouse")
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    run.add_argument("--out", help="new folder to write the result to, as Parquet")

    command(_list)
    return parser
