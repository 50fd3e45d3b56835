"""Build requests and URLs for the thirteen endpoints of the vehicle safety API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, when

from roadledger.functions.predicates import matches_values
from roadledger.functions.urls import request_url
from roadledger.operators.columns import add_missing_columns
from roadledger.schemas import ISSUED_REQUESTS, REQUEST_KEY

# URL path template for each feed and endpoint. Placeholders name the key columns used as request parameters.
PATHS = {
    ("complaints", "years"): "/products/vehicle/modelYears?issueType=c",
    (
        "complaints",
        "makes",
    ): "/products/vehicle/makes?modelYear={model_year}&issueType=c",
    (
        "complaints",
        "models",
    ): "/products/vehicle/models?modelYear={model_year}&make={make}&issueType=c",
    (
        "complaints",
        "records",
    ): "/complaints/complaintsByVehicle?make={make}&model={model}&modelYear={model_year}",
    ("ratings", "years"): "/SafetyRatings",
    ("ratings", "makes"): "/SafetyRatings/modelyear/{model_year}",
    ("ratings", "models"): "/SafetyRatings/modelyear/{model_year}/make/{make}",
    (
        "ratings",
        "variants",
    ): "/SafetyRatings/modelyear/{model_year}/make/{make}/model/{model}",
    ("ratings", "records"): "/SafetyRatings/VehicleId/{vehicle_id}",
    ("recalls", "years"): "/products/vehicle/modelYears?issueType=r",
    ("recalls", "makes"): "/products/vehicle/makes?modelYear={model_year}&issueType=r",
    (
        "recalls",
        "models",
    ): "/products/vehicle/models?modelYear={model_year}&make={make}&issueType=r",
    (
        "recalls",
        "records",
    ): "/recalls/recallsByVehicle?make={make}&model={model}&modelYear={model_year}",
}


def build_requests(feed: str, endpoint: str, keys_df: DataFrame) -> DataFrame:
    """Build one request per row of `keys_df`. Key columns that the endpoint does not use are null."""
    param_cols = [
        name for name in REQUEST_KEY if f"{{{name}}}" in PATHS[feed, endpoint]
    ]
    requests_df = keys_df.select(
        lit(feed).alias("feed"), lit(endpoint).alias("endpoint"), *param_cols
    )
    return add_missing_columns(requests_df, ISSUED_REQUESTS.schema).select(*REQUEST_KEY)


def with_urls(requests_df: DataFrame, base_url: str) -> DataFrame:
    """Add a `url` column, which is null if a required parameter is null or the feed has no such endpoint."""
    paths = [
        when(matches_values(feed=feed, endpoint=endpoint), request_url(path))
        for (feed, endpoint), path in PATHS.items()
    ]
    return requests_df.withColumn(
        "url", concat(lit(base_url.rstrip("/")), coalesce(*paths))
    )
