"""Parse API response envelopes into records.

A response is successful if its status is 200 and its body is a JSON object with an array under `results`
(`Results` in the ratings feed). Each array element is one record. Any other response is treated as failed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from roadledger.functions.json_values import (
    bind,
    json_elements,
    json_fields,
    parse_once,
)
from roadledger.functions.predicates import matches_values

HTTP_OK = 200


def extract_records(feed: str | None = None) -> Column:
    """Extract records as JSON strings, or null for a failed response. `feed` defaults to each row's `feed` column."""
    if feed is None:
        return when(
            matches_values(feed="ratings"), extract_records("ratings")
        ).otherwise(extract_records("complaints"))
    records = json_elements(
        col("body_text"), "Results" if feed == "ratings" else "results"
    )
    return when(matches_values(http_status=HTTP_OK), records)


def parse_responses(
    responses: DataFrame, feed: str, record_parser: Callable[[Column], Column]
) -> DataFrame:
    """Add `records`, parsed with `record_parser`, and `record_count`. Both are null for failed responses."""
    parsed = responses.withColumn(
        "records", parse_once(transform(extract_records(feed), record_parser))
    )
    return parsed.withColumn("record_count", array_size("records").cast("long"))


def count_response_records(responses: DataFrame) -> DataFrame:
    """Replace `body_text` with `record_count`, which includes duplicates and is null for failed responses."""
    return responses.withColumn(
        "record_count", array_size(extract_records()).cast("long")
    ).drop("body_text")


def with_rated_flag(parsed_responses: DataFrame) -> DataFrame:
    """Add a `rated` flag to parsed rating responses. The flag is null for failed responses.

    A variant is rated unless it has no records or its first record's overall rating is `Not Rated`.
    """
    is_unrated = get("records.values.overall_rating", 0).eqNullSafe("Not Rated")
    return parsed_responses.withColumn("rated", (col("record_count") > 0) & ~is_unrated)


def explode_envelope(responses: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per record, with `keep_columns`, a zero-based `record_index` and the JSON string `record`."""
    return responses.select(
        *keep_columns, posexplode(extract_records()).alias("record_index", "record")
    )


def parse_record(
    record: Column,
    fields: Mapping[str, str],
    schema: StructType,
    request_columns: Sequence[str] = (),
) -> Column:
    """Parse a JSON record into a struct.

    `fields` maps column names to JSON field names. `request_columns` take precedence over the record's values.
    """
    record_schema = StructType(
        [schema[name] for name in fields if name not in request_columns]
    )
    json_schema = StructType(
        [StructField(fields[column.name], column.dataType) for column in record_schema]
    )
    values = json_fields(
        when(record.startswith("{"), record).otherwise("{}"), json_schema
    ).cast(record_schema)
    if not request_columns:
        return values
    return bind(
        values,
        lambda parsed: struct(
            *(parsed[name].alias(name) for name in record_schema.names),
            *request_columns
        ),
    )


def with_record_columns(
    records: DataFrame, fields: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Add a typed column for each JSON field of `record`. `fields` maps column names to JSON field names.

    Existing columns in `records`, such as request keys, take precedence over the record's values.
    """
    missing_fields = {
        name: field for name, field in fields.items() if name not in records.columns
    }
    parsed = records.withColumn(
        "_fields", parse_once(parse_record(col("record"), missing_fields, schema))
    )
    return parsed.select("*", "_fields.*").drop("_fields")
