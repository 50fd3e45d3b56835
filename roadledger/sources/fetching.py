"""Fetch a DataFrame of URLs in parallel under a global rate limit."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from roadledger.config import FetchPolicy
from roadledger.schemas import TIMESTAMP, INT, STRING, build_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds. Returns the status and body, or raises `OSError` if there is no response.
Transport = Callable[..., tuple[int, str]]

_FETCH_RESULT_SCHEMA = build_schema(
    fetched_at=TIMESTAMP,
    http_status=INT,
    error_text=STRING,
    body_text=STRING,
    attempts=INT,
)
_BODIES_PER_BATCH = 64


class Clock(Protocol):
    """The subset of the `time` module needed for rate limiting."""

    def time(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body, even for HTTP errors. This is the default transport."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch_urls(
    requests_df: DataFrame,
    policy: FetchPolicy,
    transport: Transport = http_get,
    clock: Clock = time,
    transport_arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Fetch each row's `url`, adding `fetched_at`, `http_status`, `error_text`, `body_text` and `attempts`.

    Failures are returned as rows rather than raised. Every action on the result resends the requests, so
    materialize it before reuse. The columns in `transport_arg_cols` are passed to the transport as keyword
    arguments and dropped from the output.
    """
    policy_kwargs = asdict(policy)
    result_schema = to_arrow_schema(_FETCH_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = _FetchWorker(
            TaskContext.get().partitionId(), transport, clock, **policy_kwargs
        )
        for batch in batches:
            for start in range(0, batch.num_rows, _BODIES_PER_BATCH):
                request_batch = batch.slice(start, _BODIES_PER_BATCH)
                results = [
                    worker.fetch(**row)
                    for row in request_batch.select(
                        ["url", *transport_arg_cols]
                    ).to_pylist()
                ]
                key_batch = request_batch.drop_columns(list(transport_arg_cols))
                result_batch = pa.RecordBatch.from_pylist(results, result_schema)
                yield pa.record_batch(
                    key_batch.columns + result_batch.columns,
                    names=key_batch.schema.names + result_schema.names,
                )

    partitioned_df = requests_df.repartition(policy.workers, "url")
    return partitioned_df.mapInArrow(
        fetch_partition,
        build_schema(
            *requests_df.drop(*transport_arg_cols).schema, *_FETCH_RESULT_SCHEMA
        ),
    )


class _FetchWorker:
    """Sends one task's requests with rate limiting and retries.

    Time is divided into single-request slots, assigned to workers round-robin. A worker sends only at the start
    of its own slots, so the global rate limit holds without coordination, regardless of when tasks start or restart.
    """

    def __init__(
        self,
        worker_index: int,
        transport: Transport,
        clock: Clock,
        *,
        tries: int,
        timeout_seconds: float,
        pause_seconds: float,
        requests_per_second: float,
        workers: int,
    ):
        self._transport, self._clock = transport, clock
        self._tries = tries
        self._timeout = timeout_seconds
        self._pause = pause_seconds
        self._offset = worker_index / requests_per_second
        self._period = workers / requests_per_second
        self._turn = -1

    def fetch(self, url: str | None, **transport_kwargs: object) -> dict:
        if url is None:
            return {
                "fetched_at": self._now(),
                "error_text": "the request has no address",
                "attempts": 0,
            }
        for attempt in range(1, self._tries + 1):
            if attempt > 1:
                self._clock.sleep(self._pause)
            self._await_slot()
            result = {"fetched_at": self._now(), "attempts": attempt}
            try:
                status, body = self._transport(url, self._timeout, **transport_kwargs)
            except (OSError, HTTPException) as error:
                result["error_text"] = str(error) or type(error).__name__
            else:
                return {**result, "http_status": status, "body_text": body}
        return result

    def _await_slot(self) -> None:
        now = self._clock.time()
        self._turn = max(self._turn, (now - self._offset) // self._period) + 1
        self._clock.sleep(max(0.0, self._turn * self._period + self._offset - now))

    def _now(self) -> int:
        return int(self._clock.time() * 1_000_000)
