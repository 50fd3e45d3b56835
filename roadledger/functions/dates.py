"""Timestamp helpers and parsers for the feeds' date and year strings, all independent of the session time zone."""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    lit,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

# Source date format of each feed column.
DATE_PATTERNS = {
    "date_of_incident": "MM/dd/yyyy",
    "date_complaint_filed": "MM/dd/yyyy",
    "report_received_date": "dd/MM/yyyy",
    "odate": "yyyyMMdd",
    "cdate": "yyyyMMdd",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROS_PER_DAY = 86_400_000_000


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from epoch microseconds, because `F.lit` shifts dates before the Gregorian cutover."""
    return timestamp_micros(lit((timestamp - _EPOCH) // timedelta(microseconds=1)))


def never_refreshed_timestamp(as_of: datetime) -> Column:
    """Return the sentinel timestamp for new tracker keys: 1000 years before `as_of`, so they are always stale."""
    return timestamp_literal(as_of.replace(year=as_of.year - 1000))


def format_utc_timestamp(column: str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in UTC, for readers whose native type cannot hold `never_refreshed_timestamp`."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(column), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return utc_ntz.cast("string")


def whole_days_since(column: str, as_of: datetime) -> Column:
    """Count the full 24-hour periods from a timestamp to the run time."""
    return floor(
        (unix_micros(timestamp_literal(as_of)) - unix_micros(column)) / _MICROS_PER_DAY
    )


def year_as_int(column: str = "model_year") -> Column:
    """Parse a year of exactly four ASCII digits, or return null. The "unknown" sentinel 9999 parses as a number."""
    text = col(column).cast("string")
    return when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def parse_date_strict(column: str, pattern: str | None = None) -> Column:
    """Parse a date string, returning null unless it matches the pattern exactly and is a valid date.

    Spark's date parser also accepts signed or longer years, and its leniency depends on a session setting.
    """
    pattern = pattern or DATE_PATTERNS[column]
    year, month, day = (
        substring(column, pattern.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    is_well_formed = col(column).rlike(rf"\A{re.sub('[yMd]', '[0-9]', pattern)}\z") & (
        year != "0000"
    )
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))
