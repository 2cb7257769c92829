"""Forecast service clients for live HTTP requests and replay of recorded responses."""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.utc import from_micros
from skyledger.settings import DEFAULT_ENDPOINT, MAX_RUNS, RetryPolicy

SERVICE_RESPONSE_SCHEMA = (
    "run_at timestamp, location_id bigint, attempt int, http_status int, body string"
)

_QUERY_FIELDS = (
    "latitude",
    "longitude",
    "hourly",
    "past_days",
    "forecast_days",
    "timezone",
)
_RESPONSE_FIELDS = [
    ("attempt", pa.int32()),
    ("http_status", pa.int32()),
    ("body", pa.string()),
]


class Service(Protocol):
    """Interface for fetching responses to a DataFrame of requests."""

    def answers(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one ``SERVICE_RESPONSE_SCHEMA`` row per attempt. Null status means no response."""


@dataclass(frozen=True)
class RecordedService:
    """Replays logged responses for backfills and offline testing."""

    responses: DataFrame

    def answers(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        return self.responses.select(
            "run_at", "location_id", "attempt", "http_status", "body"
        )

    def during(self, run_at: datetime) -> "RecordedService":
        """Return a service filtered to a single run, to avoid scanning the others."""
        return RecordedService(
            self.responses.filter(self.responses["run_at"] == run_at)
        )

    def run_times(self) -> list[datetime]:
        """Collect the logged run start times, oldest first. Only a few are expected per day."""
        run_starts = (
            self.responses.selectExpr("unix_micros(run_at)")
            .distinct()
            .take(MAX_RUNS + 1)
        )
        if len(run_starts) > MAX_RUNS:
            raise ValueError(
                f"The log holds more than {MAX_RUNS} runs; apply it in periods."
            )
        return sorted(from_micros(micros) for (micros,) in run_starts)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as exc:
        response = exc
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Calls the service from the executors, with at most ``connections`` concurrent requests."""

    endpoint: str = DEFAULT_ENDPOINT
    connections: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def answers(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                key_fields = [batch.field("run_at"), batch.field("location_id")]
                schema = pa.schema([*key_fields, *_RESPONSE_FIELDS])
                for request in batch.to_pylist():
                    rows = [
                        request | response
                        for response in self.attempts(request, policy)
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        partitioned_df = requests.repartition(self.connections, "run_at", "location_id")
        return partitioned_df.mapInArrow(fetch_partition, SERVICE_RESPONSE_SCHEMA)

    def attempts(self, request: dict, policy: RetryPolicy) -> Iterator[dict]:
        """Yield each attempt's result, retrying until HTTP 200 with a JSON object or the limit."""
        query = urllib.parse.urlencode({name: request[name] for name in _QUERY_FIELDS})
        for attempt in range(1, policy.attempts + 1):
            if delay := policy.wait_before(attempt):
                self.sleep(delay)
            try:
                status, body = self.get(
                    f"{self.endpoint}?{query}", policy.timeout_seconds
                )
            except (OSError, HTTPException) as exc:
                status, body = None, repr(exc)
            yield {"attempt": attempt, "http_status": status, "body": body}
            if status == 200 and _is_json_object(body):
                return


def _is_json_object(body: str) -> bool:
    try:
        # NaN and Infinity are not valid JSON; parsing them with ``int`` rejects them, like Spark.
        return isinstance(json.loads(body, parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False
