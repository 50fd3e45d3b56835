"""Null-safe numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide, returning null if the denominator is zero or null."""
    return try_divide(numerator, denominator)


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def parse_star_rating(column: str) -> Column:
    """Parse a rating of exactly `1` to `5` as an integer. Any other value, including `Not Rated`, becomes null."""
    rating = col(column)
    return when(rating.isin("1", "2", "3", "4", "5"), rating.try_cast("int"))
