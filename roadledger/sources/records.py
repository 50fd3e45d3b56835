"""Parse and validate complaints, ratings and recalls from API responses.

The `open_*` functions add typed records to each response, so that a crawl can persist both without parsing twice.
`unnest_records` then returns one row per record, plus one per unparseable HTTP 200 response. Invalid rows have a
rejection `reason`, which `accepted_records` and `rejected_records` use to split the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    posexplode_outer,
    struct,
    when,
)

from roadledger.functions.json_values import bind, json_text
from roadledger.functions.predicates import matches_values
from roadledger.schemas import COMPLAINTS, RATINGS, RECALLS, STRING, VEHICLE_KEY
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.responses import HTTP_OK, parse_responses, parse_record


def filter_record_responses(responses_df: DataFrame, feed: str) -> DataFrame:
    """Return the HTTP 200 responses from a feed's `records` endpoint."""
    return responses_df.filter(
        matches_values(feed=feed, endpoint="records", http_status=HTTP_OK)
    )


def open_complaints(
    responses_df: DataFrame,
    names: FieldNames = DEFAULT_FIELD_NAMES,
    require_id: bool = True,
) -> DataFrame:
    """Parse complaints, taking the vehicle key from the request.

    With `require_id`, records without an ID are rejected because they cannot be deduplicated.
    """

    def parse_complaint(record: Column) -> Column:
        def validate(values: Column) -> Column:
            products = json_text(
                record, names.complaints["products"], values["products"]
            )
            reason = when(
                lit(require_id) & values["odi_number"].isNull(), "no odi_number"
            )
            return _validation_result(
                record, values.withField("products", products), reason
            )

        return bind(
            parse_record(record, names.complaints, COMPLAINTS.schema, VEHICLE_KEY),
            validate,
        )

    return parse_responses(responses_df, "complaints", parse_complaint)


def open_ratings(
    responses_df: DataFrame, names: FieldNames = DEFAULT_FIELD_NAMES
) -> DataFrame:
    """Parse ratings. Every field must be present, even if null, so a partial record cannot replace a complete one."""
    required_fields = lit(list(names.ratings.values()))

    def parse_rating(record: Column) -> Column:
        def validate(values: Column) -> Column:
            missing_fields = array_join(
                coalesce(
                    array_except(required_fields, json_object_keys(record)),
                    required_fields,
                ),
                ", ",
            )
            reason = when(
                missing_fields != "", concat(lit("missing fields: "), missing_fields)
            )
            reason = reason.when(
                values["vehicle_id"].isNull(),
                f"{names.ratings['vehicle_id']} is not an integer",
            )
            return bind(
                reason,
                lambda bound_reason: _validation_result(record, values, bound_reason),
            )

        return bind(parse_record(record, names.ratings, RATINGS.schema), validate)

    return parse_responses(responses_df, "ratings", parse_rating)


def open_recalls(
    responses_df: DataFrame, names: FieldNames = DEFAULT_FIELD_NAMES
) -> DataFrame:
    """Parse recalls, taking the vehicle key from each record. Missing fields are null."""

    def parse_recall(record: Column) -> Column:
        return _validation_result(
            record,
            parse_record(record, names.recalls, RECALLS.schema),
            lit(None).cast(STRING),
        )

    return parse_responses(responses_df, "recalls", parse_recall)


def unnest_records(parsed_df: DataFrame) -> DataFrame:
    """Flatten to one row per record, with its `response_id`, `fetched_at`, `record_index`, `reason` and `payload`."""
    is_unparseable = matches_values(http_status=HTTP_OK) & isnull("record_count")
    exploded_df = parsed_df.select(
        "feed",
        "response_id",
        "fetched_at",
        when(is_unparseable, "no readable list").alias("fault"),
        when(is_unparseable, col("body_text")).alias("body"),
        posexplode_outer("records").alias("record_index", "record"),
    )
    return exploded_df.filter(isnotnull("record_index") | isnotnull("fault")).select(
        "feed",
        "response_id",
        "fetched_at",
        "record_index",
        "record.values.*",
        coalesce("fault", "record.reason").alias("reason"),
        coalesce("body", "record.payload").alias("payload"),
    )


def accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records, with their source `response_id`, `fetched_at` and `record_index`."""
    return records_df.filter(isnull("reason")).drop("feed", "reason", "payload")


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid records. `payload` is the raw record, or the full response body if `record_index` is null."""
    return records_df.filter(isnotnull("reason")).select(
        "feed", "response_id", "record_index", "reason", "payload"
    )


def _validation_result(record: Column, values: Column, reason: Column) -> Column:
    return struct(
        values.alias("values"),
        reason.alias("reason"),
        when(reason.isNotNull(), record).alias("payload"),
    )
