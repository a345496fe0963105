"""Call the operators' HTTP APIs from the executors, with per-operator rate limiting.

Executors share no rate limiter, so the limit is enforced through partitioning: each operator's
calls are distributed across a fixed number of dedicated tasks, and each task throttles itself.
Backoff for one operator therefore never blocks calls to another.
"""

from __future__ import annotations

import base64
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Headers = Mapping[str, str]
# Takes (url, JSON body, headers, timeout in seconds) and returns (status code, body text).
Transport = Callable[[str, str, Headers, float], tuple[int, str]]

# Optional struct column (``status_code``, ``body``) to replay instead of sending the request.
RECORDED = "recorded"

_ATTEMPT_COLUMNS = {
    "attempt": ("int", pa.int32()),
    "fetched_at": ("timestamp_ntz", pa.timestamp("us")),
    "status_code": ("int", pa.int32()),
    "error": ("string", pa.string()),
    "elapsed_ms": ("int", pa.int32()),
    "body": ("string", pa.string()),
}


@dataclass(frozen=True)
class CallPolicy:
    """Retry, timeout, concurrency and rate limit settings for an operator's API."""

    attempts: int = 1
    timeout_seconds: float = 15
    # Any non-200 status is treated as rate limiting, and the connection backs off for this long.
    pause_seconds: int = 240
    connections: int = 1
    calls_per_second: float = 10
    # Time zone of the naive timestamps in the response logs.
    time_zone: str = "America/Sao_Paulo"


@dataclass(frozen=True)
class CredentialsFile:
    """Credentials in a JSON file that is mounted on every executor and read only there.

    The file format is ``{"<operator>": {"user": ..., "password": ..., "headers": {...}}}``.
    """

    path: str

    def __call__(self, operator: str) -> Headers:
        entry = json.loads(Path(self.path).read_text(encoding="utf-8"))[operator]
        headers = dict(entry.get("headers", {}))
        if "user" in entry:
            credentials = f"{entry['user']}:{entry['password']}".encode()
            headers["Authorization"] = f"Basic {base64.b64encode(credentials).decode()}"
        return headers


def post_json(url: str, body: str, headers: Headers, timeout: float) -> tuple[int, str]:
    """Send one HTTP POST (the default transport). Credentials are not forwarded on redirects."""
    request = urllib.request.Request(
        url, body.encode(), {"Content-Type": "application/json"}
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


class ResponseNotRecordedError(ConnectionError):
    """Raised when replaying a call that was never made or that received no response."""


def _make_replay_transport(response: Mapping | None) -> Transport:
    def transport(
        url: str, body: str, headers: Headers, timeout: float
    ) -> tuple[int, str]:
        if response is None or response["status_code"] is None:
            raise ResponseNotRecordedError
        return response["status_code"], response["body"]

    return transport


@dataclass(frozen=True)
class ApiClient:
    """Executes the API calls in a DataFrame. ``credentials`` returns an operator's headers."""

    credentials: Callable[[str], Headers]
    policy: CallPolicy = CallPolicy()
    transport: Transport = post_json
    sleep: Callable[[float], None] = time.sleep

    def call(self, calls_df: DataFrame, operators: Sequence[str]) -> DataFrame:
        """Return one row per attempt, with the call's input columns and the response.

        ``calls_df`` must have the columns ``operadora`` (one of ``operators``), ``url`` and
        ``request_body``. Every action on the result repeats the calls, so write it once and read
        it back. A retried Spark task also repeats its calls, but only one run's rows are kept.
        Calls for an operator without usable credentials are skipped and produce no rows.
        """
        connections = self.policy.connections
        operator_index = (
            F.array_position(F.lit(list(operators)), F.col("operadora")) - 1
        )
        partition_id = operator_index * connections + F.pmod(
            F.xxhash64("url", "request_body"), F.lit(connections)
        )
        partitioned_df = calls_df.repartitionById(
            max(1, len(operators) * connections), partition_id.cast("int")
        )
        attempt_ddl = ", ".join(
            f"{name} {dtype}" for name, (dtype, _) in _ATTEMPT_COLUMNS.items()
        )
        input_ddl = calls_df.drop(RECORDED).schema.toDDL()
        return partitioned_df.mapInArrow(
            self._serve_lane, f"{input_ddl}, {attempt_ddl}"
        )

    def _serve_lane(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        connection = _Connection(self)
        for batch in batches:
            input_batch = batch.select(
                [name for name in batch.schema.names if name != RECORDED]
            )
            for row_index, call in enumerate(batch.to_pylist()):
                if attempts := list(connection.attempts(call)):
                    output_batch = input_batch.take([row_index] * len(attempts))
                    for name, (_, dtype) in _ATTEMPT_COLUMNS.items():
                        values = [attempt.get(name) for attempt in attempts]
                        output_batch = output_batch.append_column(
                            name, pa.array(values, dtype)
                        )
                    yield output_batch
        # Wait out any remaining delay, as the operator's next task does not inherit throttle state.
        connection.wait_until_free()


class _Connection:
    """Sends a single task's API calls sequentially, with rate limiting."""

    def __init__(self, client: ApiClient):
        self._client = client
        self._headers: dict[str, Headers | None] = {}
        self._free_at = time.monotonic()

    def attempts(self, call: Mapping) -> Iterator[dict]:
        """Yield attempts until HTTP 200 or the attempt limit. Transport errors are not retried."""
        policy = self._client.policy
        headers = self._headers_of(call["operadora"])
        if headers is None:
            return
        transport = (
            _make_replay_transport(call[RECORDED])
            if RECORDED in call
            else self._client.transport
        )
        for attempt in range(1, policy.attempts + 1):
            response = self._send(transport, call["url"], call["request_body"], headers)
            yield {"attempt": attempt, **response}
            if response.get("status_code") in (200, None):
                return
            self._free_at = max(self._free_at, time.monotonic() + policy.pause_seconds)

    def wait_until_free(self) -> None:
        if (wait_seconds := self._free_at - time.monotonic()) > 0:
            self._client.sleep(wait_seconds)

    def _headers_of(self, operator: str) -> Headers | None:
        if operator not in self._headers:
            try:
                self._headers[operator] = self._client.credentials(operator)
            except (OSError, LookupError, ValueError):
                self._headers[operator] = None
        return self._headers[operator]

    def _send(
        self, transport: Transport, url: str, body: str, headers: Headers
    ) -> dict:
        policy = self._client.policy
        self.wait_until_free()
        start_time = time.monotonic()
        self._free_at = start_time + policy.connections / policy.calls_per_second
        response = {
            "fetched_at": datetime.now(ZoneInfo(policy.time_zone)).replace(tzinfo=None)
        }
        try:
            status, text = transport(url, body, headers, policy.timeout_seconds)
            response |= {"status_code": status, "body": text}
        except Exception as error:
            # Log only the exception type, because error messages can leak header values.
            cause = getattr(error, "reason", None)
            response["error"] = type(
                cause if isinstance(cause, Exception) else error
            ).__name__
        return {**response, "elapsed_ms": int((time.monotonic() - start_time) * 1000)}


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
