"""Run configuration. Jobs never read the clock or generate their own seed, so runs are reproducible."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

from roadledger.sources.field_names import FieldNames


@dataclass(frozen=True)
class RunConfig:
    """The logical time and crawl limits of a run. A cap of None means unlimited.

    Attributes:
        as_of: The run time. It also identifies the run: rerunning with the same value resumes it.
        seed: Seed for sampling keys in the capped tiers. Vary it daily to rotate the sample.
        lookback_years: Number of past model years to keep refreshed.
        priority_make: A make whose complaints are fetched every day, exempt from the cap.
        make_aliases: Make spellings to normalize when computing the complaint rate.
        backfill_cap: Maximum number of empty complaint model lists from past years to refetch.
        complaint_cap: Maximum number of vehicles to fetch complaints for, excluding the priority make.
        recheck_cap: Maximum number of unrated current-year variants to refetch.
        recall_cap: Maximum number of vehicles to fetch recalls for.
        acknowledge_failures: Whether a failed fetch is marked as refreshed with no records instead of remaining due.
        require_usable_drop: Whether to abort before truncating the investigations if no file drop can be loaded.
        field_names: The source field name for each column, as used by the service and its layout sheets.
    """

    as_of: datetime
    seed: int
    lookback_years: int = 7
    priority_make: str | None = None
    make_aliases: Mapping[str, str] = field(default_factory=dict)
    backfill_cap: int | None = 500
    complaint_cap: int | None = 400
    recheck_cap: int | None = 50
    recall_cap: int | None = 750
    acknowledge_failures: bool = True
    require_usable_drop: bool = True
    field_names: FieldNames = field(default_factory=FieldNames)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        object.__setattr__(self, "as_of", self.as_of.astimezone(timezone.utc))

    @property
    def name(self) -> str:
        """The run time, formatted for use in a directory name."""
        return f"{self.as_of:%Y%m%dT%H%M%S}"

    def days_later(self, days: int) -> "RunConfig":
        """Return a copy with both the run time and the seed advanced by `days`."""
        return replace(
            self, as_of=self.as_of + timedelta(days=days), seed=self.seed + days
        )


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and rate limit settings for the remote service.

    Attributes:
        tries: Maximum attempts per request. Only attempts that get no response at all are retried.
        timeout_seconds: Timeout for each attempt.
        pause_seconds: Delay after an attempt that gets no response.
        requests_per_second: Rate limit across all workers, including retries.
        workers: Number of tasks that share the rate limit.
    """

    tries: int = 3
    timeout_seconds: float = 30.0
    pause_seconds: float = 5.0
    requests_per_second: float = 1.0
    workers: int = 8

    def __post_init__(self) -> None:
        if (
            min(
                self.tries, self.timeout_seconds, self.requests_per_second, self.workers
            )
            <= 0
        ):
            raise ValueError(
                "tries, timeout_seconds, requests_per_second and workers must be positive"
            )
