"""Build request URLs from key columns."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, url_encode

# Differences between HTML form encoding, which `url_encode` uses, and RFC 3986.
_FORM_TO_URI = {"+": "%20", "*": "%2A", "%7E": "~"}


def percent_encode(column: str) -> Column:
    """Percent-encode a value for a URL path or query string. Only ASCII letters, digits and `-._~` are not escaped."""
    encoded = url_encode(col(column).cast("string"))
    for form, uri in _FORM_TO_URI.items():
        encoded = replace(encoded, lit(form), lit(uri))
    return encoded


def request_url(template: str) -> Column:
    """Replace each `{column}` in the template with that column's encoded value. Returns null if any value is null."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            parts.append(percent_encode(column))
    return concat(*parts)
