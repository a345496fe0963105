"""Tests for live API calls using a fake transport, with no network. All credentials are fake."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from email.message import Message
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, make_departure, create_df, table, values
from tripmart.functions.dates import DayRange
from tripmart.plain_sql import plain_sql
from tripmart.plans.ingest.live import LiveAnswers
from tripmart.plans.ingest.queries import live_api_fetch
from tripmart.sources.api import ApiClient, CallPolicy, CredentialsFile, post_json
from tripmart.sources.warehouse import Table

HOSTS = [
    {"empresa_id": 1, "operadora": "north", "host": "https://north.example"},
    {"empresa_id": 2, "operadora": "south", "host": "https://south.example"},
]
INTERFACES = [
    {"operadora": "north", "lookup_url": "https://north.example/departures"},
    {
        "operadora": "south",
        "lookup_url": "https://south.example/departures",
        "calls_per_second": 1,
    },
]
DAY = DayRange.of("2024-04-01")
SECRETS = {
    "north": {"headers": {"X-Key": "made-up-north-key"}},
    "south": {"user": "made-up", "password": "made-up-south-password"},
}


@pytest.fixture
def trace(tmp_path) -> Path:
    """Create a trace file in which the executors log their API calls and waits."""
    (tmp_path / "trace").touch()
    return tmp_path / "trace"


@pytest.fixture
def client(tmp_path, trace):
    """Return a factory for clients whose responses come from ``handler(url, request, attempt)``."""
    (tmp_path / "credentials.json").write_text(json.dumps(SECRETS))

    def log_event(*event):
        with open(trace, "a") as file:
            file.write(json.dumps(event) + "\n")

    def make_client(handler, **policy_options) -> ApiClient:
        sent_bodies = []

        def transport(url, body, headers, timeout):
            log_event("call", url, json.loads(body), headers, timeout)
            sent_bodies.append(body)
            return handler(url, json.loads(body), sent_bodies.count(body))

        credentials = CredentialsFile(str(tmp_path / "credentials.json"))
        return ApiClient(
            credentials,
            CallPolicy(**policy_options),
            transport,
            lambda s: log_event("wait", s),
        )

    return make_client


@pytest.fixture
def live(spark, warehouse):
    def make_source(client: ApiClient, **options) -> LiveAnswers:
        hosts_df = table(spark, "carrier_hosts", *HOSTS)
        interfaces_df = table(spark, "operator_interfaces", *INTERFACES)
        return LiveAnswers(client, hosts_df, interfaces_df, warehouse, **options)

    return make_source


def create_requests_df(spark, count: int, carriers=(1,)):
    rows = [(carrier, str(n), DAY.first) for carrier in carriers for n in range(count)]
    return create_df(spark, "empresa_id servico trip_date", rows)


def read_trace_events(trace: Path, event_type: str) -> list:
    return [
        event[1:]
        for event in map(json.loads, trace.read_text().splitlines())
        if event[0] == event_type
    ]


def create_calls_df(spark, count: int, operators=("north",)):
    rows = [
        (name, f"https://{name}.example", str(n))
        for name in operators
        for n in range(count)
    ]
    return create_df(spark, "operadora url request_body", rows).coalesce(1)


@pytest.mark.parametrize(
    "attempts, expected",
    [
        (1, [("0", 1, 429), ("1", 1, 200)]),
        (3, [("0", 1, 429), ("0", 2, 200), ("1", 1, 200)]),
    ],
)
def test_rate_limited_response_triggers_one_backoff(
    spark, client, trace, attempts, expected
):
    api = client(
        lambda url, n, attempt: (429 if (n, attempt) == (0, 1) else 200, "[]"),
        attempts=attempts,
    )
    responses_df = api.call(create_calls_df(spark, 2), ["north"])
    assert values(responses_df, "request_body", "attempt", "status_code") == expected
    assert [wait for wait, in read_trace_events(trace, "wait") if wait > 1] == [
        pytest.approx(240, abs=5)
    ]
    assert {timeout for *_, timeout in read_trace_events(trace, "call")} == {15}


def test_transport_error_is_not_retried_and_its_message_is_not_logged(
    spark, client, trace
):
    def raise_timeout(url, request, attempt):
        raise urllib.error.URLError(TimeoutError("while sending made-up-north-key"))

    responses_df = client(raise_timeout, attempts=3).call(
        create_calls_df(spark, 2), ["north"]
    )
    assert (
        values(responses_df, "attempt", "status_code", "error")
        == [(1, None, "TimeoutError")] * 2
    )
    assert all(wait < 1 for wait, in read_trace_events(trace, "wait"))


def test_each_operator_has_its_own_rate_limited_connections(spark, client, trace):
    operators = ["north", "south", "without credentials"]
    api = client(lambda *_: (200, "[]"), connections=2, calls_per_second=0.02)
    responses_df = api.call(
        create_calls_df(spark, 20, operators), operators
    ).withColumn("task", F.spark_partition_id())
    assert values(
        responses_df.select("task", "operadora", "status_code").distinct()
    ) == [(task, operators[task // 2], 200) for task in range(4)]
    assert read_trace_events(trace, "wait") == [[pytest.approx(100, abs=5)]] * 40


@pytest.fixture
def own_route():
    """Return a handler that serves one ticket per service, with the service ID as destination."""
    base_departure = make_departure()

    def handler(url, request, attempt):
        if url.endswith("/departures"):
            return 200, json.dumps([base_departure | {"servico": request["destino"]}])
        service = request["servico"]
        return 200, json.dumps([{"servico": service, "origem": 1, "destino": service}])

    return handler


def test_repeated_fetch_reuses_logged_responses(spark, client, live, trace, own_route):
    departures_df = table(
        spark, "disponibilidade_rota", *[{"servico": "10", "empresaid": 2}] * 2
    )
    for _ in range(2):
        live(client(own_route)).fetch(departures_df, DAY, DAY.shifted(2))
    assert [request for _, request, *_ in read_trace_events(trace, "call")] == [
        {"servico": "10", "data": "2024-04-01", "empresa": "2"},
        {"origem": "1", "destino": "10", "data": "2024-04-03"},
    ]
    assert all(
        0.1 < wait <= 1 for wait, in read_trace_events(trace, "wait")
    ), "the operator's own limit holds"


def test_restart_with_more_requests_sends_only_new_ones(spark, client, live, trace):
    source = live(client(lambda *_: (200, "[]")), calls_per_part=10)
    for count in (6, 9, 10):
        responses_df = source.ticket_answers(
            create_requests_df(spark, count), DAY, "run"
        )
        assert values(responses_df, "status_code") == [200] * count
        assert len(read_trace_events(trace, "call")) == count


def test_slow_operator_does_not_block_other_operators_batches(
    spark, client, live, warehouse
):
    manifest_dir = Path(warehouse.folder.uri, "ticket_responses", "_loads")

    def handler(url, request, attempt):
        deadline = time.monotonic() + 60
        # The first manifest creates the log table; the next two are the other operator's batches.
        while "north" in url and len(list(manifest_dir.glob("*.json"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError
            time.sleep(0.1)
        return 200, "[]"

    source = live(client(handler), calls_per_part=1)
    responses_df = source.ticket_answers(
        create_requests_df(spark, 2, (1, 2)), DAY, "run"
    )
    assert values(responses_df, "status_code") == [200] * 4


def test_replay_logs_recorded_responses(spark, data):
    log_df = live_api_fetch(spark, data)
    assert log_df.filter("(status_code IS NULL) = (error IS NULL)").isEmpty()
    actual_df = log_df.drop("fetched_at", "error", "elapsed_ms")
    assert_matches_sql(actual_df, plain_sql("rehearsed_calls"), data)


def test_restart_repeats_only_unpublished_batch(
    spark, client, live, trace, warehouse, monkeypatch
):
    requests_df = create_requests_df(spark, 30)
    original_publish = Table.publish
    source = live(client(lambda *_: (200, "[]")), calls_per_part=12)
    unpublished_row_counts = []

    def fail_on_second_batch(log_table, staged, **kwargs):
        if staged.number == 3:
            unpublished_row_counts.append(staged.row_count)
            raise SystemExit
        return original_publish(log_table, staged, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "publish", fail_on_second_batch)
        source.ticket_answers(requests_df, DAY, "run")
    assert (
        values(source.ticket_answers(requests_df, DAY, "run"), "status_code")
        == [200] * 30
    )
    log_table = warehouse.table("ticket_responses")
    assert log_table.read().count() == 30
    assert len(read_trace_events(trace, "call")) == 30 + unpublished_row_counts[0]


@pytest.mark.parametrize("status", [200, 429])
def test_post_json_sends_request_and_returns_any_status(monkeypatch, status):
    sent_requests, headers = [], Message()
    headers["Content-Type"] = "application/json; charset=latin-1"

    def fake_urlopen(request, timeout):
        sent_requests.append((request, timeout))
        body = io.BytesIO('["São"]'.encode("latin-1"))
        if status != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", headers, body
            )
        return urllib.response.addinfourl(body, headers, request.full_url, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert post_json("https://north.example/x", "{}", {"Key": "made-up"}, 15) == (
        status,
        '["São"]',
    )
    [(request, timeout)] = sent_requests
    assert (request.get_method(), request.data, timeout) == ("POST", b"{}", 15)
    assert request.unredirected_hdrs == {"Key": "made-up"}
