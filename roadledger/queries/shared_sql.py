"""SQL fragments shared by the DuckDB reference queries. Tables are referenced by name, and the time zone is UTC."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from roadledger.schemas import COMPLAINTS, RATINGS, RECALLS, STRING, VEHICLE_KEY, Table
from roadledger.sources.field_names import (
    COMPLAINT_FIELDS,
    RATING_FIELDS,
    RECALL_FIELDS,
)

RUN_TIME = "TIMESTAMPTZ '2024-01-31 12:00:00+00'"
NEVER_FETCHED_TIME = "to_timestamp(epoch(TIMESTAMP '1024-01-31 12:00:00'))"
LAST_UPDATED_AS_TEXT = "strftime(make_timestamp(epoch_us(last_updated)), '%Y-%m-%d %H:%M:%S') AS last_updated"
YEAR = "CASE WHEN regexp_full_match(model_year, '[0-9]{4}') THEN try_cast(model_year AS INT) END"

_DATE_FORMATS = {
    "date_of_incident": "%m/%d/%Y",
    "date_complaint_filed": "%m/%d/%Y",
    "report_received_date": "%d/%m/%Y",
    "odate": "%Y%m%d",
    "cdate": "%Y%m%d",
}


def parse_date_sql(column: str) -> str:
    """Build SQL that parses a string column as a date, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({column}, '{_DATE_FORMATS[column]}')"
    is_exact = f"strftime({parsed}, '{_DATE_FORMATS[column]}') = {column}"
    return f"CASE WHEN {is_exact} AND year({parsed}) > 0 THEN {parsed}::DATE END"


def string_literals_sql(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for an `IN` list."""
    return ", ".join(f"'{value}'" for value in values)


def csv_round_trip_sql(source: str, schema: StructType) -> str:
    """Build SQL that simulates a CSV round trip by converting empty strings to null."""
    select_exprs = (
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.dataType == STRING
            else field.name
        )
        for field in schema
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


def _deduplicate_sql(source: str, table: Table, keys: str, order_by: str) -> str:
    tiebreakers = ", ".join(f"{name} ASC NULLS LAST" for name in table.columns)
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}, {tiebreakers}) = 1"


def first_complaints_sql(source: str = "complaints") -> str:
    return _deduplicate_sql(source, COMPLAINTS, "odi_number", "ingested_at")


def latest_ratings(source: str = "ratings", keys: str = "vehicle_id") -> str:
    return _deduplicate_sql(source, RATINGS, keys, "rating_updated_on DESC")


def recalls_per_campaign_sql(source: str = "recalls") -> str:
    return _deduplicate_sql(
        source,
        RECALLS,
        "campaign_number, model_year, make, model",
        "action_number DESC NULLS FIRST",
    )


def recalls_per_component_sql(source: str = "recalls") -> str:
    keys = "campaign_number, report_received_date, component, model_year, make, model"
    return _deduplicate_sql(source, RECALLS, keys, "action_number ASC NULLS LAST")


FIRST_COMPLAINTS = first_complaints_sql()

SALES_MAKES = """
SELECT * EXCLUDE (makes), unnest(makes) AS make, generate_subscripts(makes, 1)::INT - 1 AS make_position
FROM (SELECT *, string_split(regexp_replace(automaker, ',$', ''), ',') AS makes FROM car_sales)
"""

RESPONSES = """
SELECT * EXCLUDE (listed), CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS records
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body_text)
                   THEN json_extract(body_text, if(feed = 'ratings', '$.Results', '$.results')) END AS listed
    FROM api_responses
)
"""


def explode_records_sql(responses: str) -> str:
    """Build SQL that explodes each response's `records` array into one row per record."""
    return f"""
    SELECT * EXCLUDE (records, body_text), unnest(records) AS record,
           generate_subscripts(records, 1)::INT - 1 AS record_index
    FROM {responses}
    """


def extract_field_sql(name: str, data_type: str = "string") -> str:
    """Build SQL that extracts a field from `record`. Numeric and boolean fields are null on a JSON type mismatch."""
    value = f"""json_extract_string(record, '$."{name}"')"""
    allowed_types = {
        "bigint": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "boolean": "'BOOLEAN'",
    }
    if data_type not in allowed_types:
        return value
    return f"""CASE WHEN json_type(record, '$."{name}"') IN ({allowed_types[data_type]}) THEN try_cast({value} AS {data_type}) END"""


def _fields(field_mapping: dict[str, str], table: Table) -> str:
    column_types = {
        column: table.schema[column].dataType.simpleString() for column in field_mapping
    }
    return ", ".join(
        f"{extract_field_sql(name, column_types[column])} AS {column}"
        for column, name in field_mapping.items()
    )


PRODUCTS = "coalesce(nullif(json_extract(record, '$.products')::VARCHAR, 'null'), '{}') AS products"


def parse_complaints_sql(responses: str) -> str:
    scalar_fields = {
        column: name
        for column, name in COMPLAINT_FIELDS.items()
        if column != "products"
    }
    return f"""
    SELECT response_id, record_index, {_fields(scalar_fields, COMPLAINTS)}, {PRODUCTS}, make, model, model_year
    FROM ({explode_records_sql(responses)}) WHERE feed = 'complaints' AND endpoint = 'records'
    """


def parse_ratings_sql(responses: str) -> str:
    return f"""
    SELECT response_id, record_index, {_fields(RATING_FIELDS, RATINGS)}, {RUN_TIME} AS rating_updated_on
    FROM ({explode_records_sql(responses)})
    WHERE feed = 'ratings' AND endpoint = 'records' AND {extract_field_sql("VehicleId", "bigint")} IS NOT NULL
      AND list_has_all(json_keys(record), [{string_literals_sql(RATING_FIELDS.values())}])
    """


def parse_recalls_sql(responses: str) -> str:
    return f"""
    SELECT response_id, record_index, {_fields(RECALL_FIELDS, RECALLS)}
    FROM ({explode_records_sql(responses)}) WHERE feed = 'recalls' AND endpoint = 'records'
    """


def parse_catalog_entries_sql(responses: str) -> str:
    """Build SQL that parses catalog entries from listing responses."""
    vehicle_key_exprs = (
        f"CASE WHEN endpoint = 'variants' THEN r.{column} WHEN feed = 'ratings' THEN {extract_field_sql(pascal_name)}"
        f" ELSE {extract_field_sql(camel_name)} END AS {column}"
        for column, camel_name, pascal_name in zip(
            VEHICLE_KEY, ("modelYear", "make", "model"), ("ModelYear", "Make", "Model")
        )
    )
    return f"""
    SELECT feed, endpoint, {", ".join(vehicle_key_exprs)},
           CASE WHEN feed = 'ratings' THEN {extract_field_sql("VehicleId", "bigint")} END AS vehicle_id,
           CASE WHEN endpoint = 'variants' THEN {extract_field_sql("VehicleDescription")} END AS vehicle_description
    FROM ({explode_records_sql(responses)}) r
    """


FETCHED_COMPLAINTS = parse_complaints_sql(f"({RESPONSES})")
FETCHED_RATINGS = parse_ratings_sql(f"({RESPONSES})")
FETCHED_RECALLS = parse_recalls_sql(f"({RESPONSES})")
