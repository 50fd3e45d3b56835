"""Parse the API's year, make, model and variant listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from roadledger.functions.predicates import matches_values
from roadledger.operators.columns import conform_to_schema
from roadledger.operators.sets import union_all
from roadledger.schemas import VEHICLE_KEY, VEHICLE_CATALOG
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.responses import parse_responses, parse_record


def parse_listing(
    responses_df: DataFrame,
    feed: str,
    endpoint: str,
    names: FieldNames = DEFAULT_FIELD_NAMES,
    from_request: Sequence[str] = (),
) -> DataFrame:
    """Parse the responses of one listing endpoint, adding a typed `records` column.

    Make and model values come from the records, except for the columns in `from_request`. Variants always take
    their vehicle key from the request, regardless of the record's contents.
    """
    field_mapping = names.rating_listings if feed == "ratings" else names.listings
    if endpoint == "variants":
        field_mapping, from_request = names.variants, VEHICLE_KEY
    return parse_responses(
        responses_df,
        feed,
        lambda record: parse_record(
            record, field_mapping, VEHICLE_CATALOG.schema, from_request
        ),
    )


def listed_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode a parsed listing into one catalog row per record, keeping duplicates."""
    return conform_to_schema(
        parsed_df.select("feed", "endpoint", inline("records")), VEHICLE_CATALOG.schema
    )


def extract_catalog_entries(
    responses_df: DataFrame,
    names: FieldNames = DEFAULT_FIELD_NAMES,
    from_request: Sequence[str] = (),
) -> DataFrame:
    """Extract one catalog row per listed make, model or variant from raw responses of any type, keeping duplicates."""
    make_model_df = responses_df.filter(col("endpoint").isin("makes", "models"))
    is_rating = matches_values(feed="ratings")
    listings = (
        parse_listing(
            make_model_df.filter(~is_rating),
            "complaints",
            "models",
            names,
            from_request,
        ),
        parse_listing(
            make_model_df.filter(is_rating), "ratings", "models", names, from_request
        ),
        parse_listing(
            responses_df.filter(is_rating & matches_values(endpoint="variants")),
            "ratings",
            "variants",
            names,
        ),
    )
    return union_all(*map(listed_entries, listings))
