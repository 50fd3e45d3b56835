"""Predicates for building refresh rules. Bounds are literals to allow predicate pushdown."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col

from roadledger.functions.dates import timestamp_literal, year_as_int


def year_at_least(min_year: int, column: str = "model_year") -> Column:
    """Check whether the model year is `min_year` or later. Malformed years never match."""
    return year_as_int(column) >= min_year


def year_in_range(
    as_of: datetime,
    min_offset: int,
    max_offset: int | None = None,
    column: str = "model_year",
) -> Column:
    """Check whether the model year is within inclusive offsets of the run year. `max_offset=None` is unbounded."""
    if max_offset is None:
        return year_at_least(as_of.year + min_offset, column)
    return year_as_int(column).between(as_of.year + min_offset, as_of.year + max_offset)


def is_stale_by_date(
    as_of: datetime, days: int, column: str = "last_updated"
) -> Column:
    """Check whether the timestamp is strictly earlier than UTC midnight `days` days before the run date."""
    midnight = as_of.astimezone(timezone.utc).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    return col(column) < timestamp_literal(midnight - timedelta(days=days))


def is_stale_by_elapsed_time(
    as_of: datetime, days: int, column: str = "last_updated"
) -> Column:
    """Check whether the timestamp is at least `days` * 24 hours before the run time."""
    return col(column) <= timestamp_literal(as_of - timedelta(days=days))


def matches_values(**values: object) -> Column:
    """Check whether every named column equals its given value. Nulls never match."""
    return reduce(and_, (col(name) == value for name, value in values.items()))


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)
