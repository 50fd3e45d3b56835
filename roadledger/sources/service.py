"""Live and recorded API clients. Crawls depend only on the `Service` protocol, so clients are interchangeable."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_list,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadledger.config import FetchPolicy
from roadledger.operators.columns import conform_to_schema
from roadledger.operators.joins import null_safe_join
from roadledger.operators.sets import union_all
from roadledger.schemas import LANDED_RESPONSES, REQUEST_KEY
from roadledger.sources.endpoints import with_urls
from roadledger.sources.fetching import Clock, Transport, http_get, fetch_urls
from roadledger.sources.store import Store


class Service(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return the responses to distinct requests, with the `LANDED_RESPONSES` columns."""


@dataclass(frozen=True)
class LiveService:
    """Calls the API at `base_url`. Returns one row per request: the response, or the error from the last attempt."""

    base_url: str
    policy: FetchPolicy = FetchPolicy()
    transport: Transport = http_get
    clock: Clock = time

    def fetch(self, requests: DataFrame) -> DataFrame:
        responses = fetch_urls(
            with_urls(requests, self.base_url), self.policy, self.transport, self.clock
        )
        return responses.withColumn("response_id", xxhash64(*REQUEST_KEY, "fetched_at"))


@dataclass(frozen=True)
class RecordedService:
    """Returns all attempts in `recording` for each request. A request may have none."""

    recording: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        return null_safe_join(
            self.recording, requests, REQUEST_KEY, "left_semi"
        ).withColumn("attempts", lit(1))


@dataclass(frozen=True)
class ReplayedService:
    """Simulates a live client by replaying each request's recorded attempts in chronological order.

    Any HTTP status ends the fetch. An attempt with no status, or past the end of the recording, is retried as the
    policy allows, without delay. Returns one row per request. If no attempt got a response, only the request key
    and `attempts` are populated.
    """

    recording: DataFrame
    policy: FetchPolicy = FetchPolicy()

    def fetch(self, requests: DataFrame) -> DataFrame:
        has_status = transform("tries.http_status", lambda status: status.isNotNull())
        response_pos = array_position(has_status, True).cast("int")
        attempts = when(response_pos > 0, response_pos).otherwise(self.policy.tries)
        recorded = get_recorded_attempts(self.recording, requests, self.policy.tries)
        results = recorded.select(
            *REQUEST_KEY,
            attempts.alias("attempts"),
            get("tries", response_pos - 1).alias("answer")
        )
        return results.select(*REQUEST_KEY, "attempts", "answer.*")


def get_recorded_attempts(
    recording: DataFrame, requests: DataFrame, limit: int
) -> DataFrame:
    """Return each distinct request with its first `limit` recorded attempts, oldest first, in the array `tries`.

    Requests and attempts are grouped in a single shuffle, and later attempts are dropped before that shuffle.
    """
    value_columns = [
        name
        for name in recording.columns
        if name not in (*REQUEST_KEY, "fetched_at", "response_id")
    ]
    combined = union_all(
        requests,
        recording.select(
            *REQUEST_KEY,
            struct("fetched_at", "response_id", *value_columns).alias("try")
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy("try.fetched_at", "try.response_id")
    )
    earliest = combined.withColumn("place", row_number).filter(
        col("place") <= limit + 1
    )
    attempts = sort_array(collect_list("try")).alias("tries")
    return (
        earliest.groupBy(*REQUEST_KEY)
        .agg(bool_or(isnull("try")).alias("asked"), attempts)
        .filter("asked")
        .drop("asked")
    )


def land_responses(
    store: Store,
    service: Service,
    requests: DataFrame,
    step: str | None = None,
    open_bodies: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fetch distinct requests and store the raw responses. Reading the result does not refetch them.

    Columns added by the `open_bodies` parser are stored in the same write, so reads do not reparse the bodies.
    An endpoint's responses often come from a single file, so they are rebalanced across all cores before parsing.
    """
    responses = conform_to_schema(
        service.fetch(requests.select(*REQUEST_KEY)), LANDED_RESPONSES.schema
    )
    if open_bodies:
        responses = open_bodies(responses.hint("rebalance", *REQUEST_KEY))
    return store.append_whole(LANDED_RESPONSES, responses, step)
