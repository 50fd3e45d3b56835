"""Explicit schemas for every table. Nothing is inferred, so an empty batch cannot change a schema.

Years and dates are stored as the raw strings returned by the API. A model year of 9999 means unknown.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

VEHICLE_KEY = ("model_year", "make", "model")
REQUEST_KEY = ("feed", "endpoint", *VEHICLE_KEY, "vehicle_id")


@dataclass(frozen=True)
class Table:
    """A table definition. `key` uniquely identifies a row after deduplication; some tables have no key.

    If `looked_up` is set, compaction clusters the table by key so that key lookups read few files.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    looked_up: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields followed by the given nullable columns."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_VEHICLE_SCHEMA = build_schema(model_year=STRING, make=STRING, model=STRING)
_REQUEST_SCHEMA = build_schema(
    feed=STRING,
    endpoint=STRING,
    model_year=STRING,
    make=STRING,
    model=STRING,
    vehicle_id=LONG,
)

# Owner complaints, attributed to the requested vehicle. `products` is JSON; `components` is comma-separated.
COMPLAINTS = Table(
    "complaints",
    build_schema(
        odi_number=LONG,
        manufacturer=STRING,
        crash=BOOLEAN,
        fire=BOOLEAN,
        number_of_injuries=LONG,
        number_of_deaths=LONG,
        date_of_incident=STRING,
        date_complaint_filed=STRING,
        vin=STRING,
        components=STRING,
        summary=STRING,
        products=STRING,
        make=STRING,
        model=STRING,
        model_year=STRING,
        ingested_at=TIMESTAMP,
    ),
    key=("odi_number",),
)

# Crash-test results, one row per tested variant and fetch. Star ratings are `1` to `5` or `Not Rated`.
RATINGS = Table(
    "ratings",
    build_schema(
        overall_rating=STRING,
        overall_front_crash_rating=STRING,
        front_crash_driverside_rating=STRING,
        front_crash_passengerside_rating=STRING,
        overall_side_crash_rating=STRING,
        side_crash_driverside_rating=STRING,
        side_crash_passengerside_rating=STRING,
        barrier_and_pole_rating_front=STRING,
        barrier_and_pole_rating_rear=STRING,
        side_barrier_rating_overall=STRING,
        rollover_rating=STRING,
        rollover_rating2=STRING,
        rollover_possibility=DOUBLE,
        rollover_possibility2=DOUBLE,
        dynamic_tip_result=STRING,
        side_pole_crash_rating=STRING,
        electronic_stability_control=STRING,
        forward_collision_warning=STRING,
        lane_departure_warning=STRING,
        model_year=LONG,
        make=STRING,
        model=STRING,
        vehicle_description=STRING,
        vehicle_id=LONG,
        rating_updated_on=TIMESTAMP,
    ),
    key=("vehicle_id",),
    looked_up=True,
)

# Recall records per campaign, vehicle and component. `action_number` references a related investigation.
RECALLS = Table(
    "recalls",
    build_schema(
        manufacturer=STRING,
        campaign_number=STRING,
        park_it=BOOLEAN,
        park_outside=BOOLEAN,
        report_received_date=STRING,
        component=STRING,
        summary=STRING,
        consequence=STRING,
        remedy=STRING,
        notes=STRING,
        model_year=STRING,
        make=STRING,
        model=STRING,
        action_number=STRING,
    ),
    key=("campaign_number", *VEHICLE_KEY),
    looked_up=True,
)

# Defect investigations per vehicle, component and campaign (`campno`), opened on `odate` and closed on `cdate`.
INVESTIGATIONS = Table(
    "investigations",
    build_schema(
        action_number=STRING,
        make=STRING,
        model=STRING,
        model_year=STRING,
        compname=STRING,
        mfr_name=STRING,
        odate=STRING,
        cdate=STRING,
        campno=STRING,
        subject=STRING,
        summary=STRING,
    ),
)

# A parent company's complaints per vehicle sold, as a fraction, repeated for each of its makes.
COMPLAINT_RATE = Table(
    "complaint_rate",
    build_schema(
        parent=STRING,
        make=STRING,
        model_year=LONG,
        parent_autos_sold=LONG,
        world_rank=LONG,
        parent_model_year_complaints=LONG,
        parent_model_year_percentage=DOUBLE,
    ),
)

# Manually maintained sales per parent company (`umbrella`) and year. `automaker` lists its makes, comma-separated.
CAR_SALES = Table(
    "car_sales",
    build_schema(
        automaker=STRING,
        umbrella=STRING,
        sales_year=LONG,
        sold_autos=LONG,
        sales_status=STRING,
        world_rank=LONG,
    ),
)

# Downloaded archives of the investigation file, each with its data dictionary.
INVESTIGATION_DROPS = Table(
    "investigation_drops",
    build_schema(
        drop_id=LONG, file_name=STRING, zip_bytes=BinaryType(), dictionary_text=STRING
    ),
    key=("drop_id",),
)

# Recorded API request attempts. `http_status` is null if no response was received.
API_RESPONSES = Table(
    "api_responses",
    build_schema(
        *build_schema(response_id=LONG),
        *_REQUEST_SCHEMA,
        fetched_at=TIMESTAMP,
        http_status=INT,
        error_text=STRING,
        body_text=STRING,
    ),
    key=("response_id",),
)

# The model years in each feed's latest listing.
MODEL_YEARS = Table(
    "model_years",
    build_schema(feed=STRING, model_year=STRING),
    key=("feed", "model_year"),
)

# Every make, model and variant ever listed. `endpoint` identifies the entry type.
VEHICLE_CATALOG = Table(
    "vehicle_catalog",
    build_schema(*_REQUEST_SCHEMA, vehicle_description=STRING),
    key=(*REQUEST_KEY, "vehicle_description"),
)

# Last fetch time and record count for each make's model listing.
MAKE_TRACKER = Table(
    "make_tracker",
    build_schema(
        feed=STRING,
        model_year=STRING,
        make=STRING,
        last_updated=TIMESTAMP,
        record_count=LONG,
    ),
    key=("feed", "model_year", "make"),
)

# Last fetch time and record count for each vehicle's complaints, recalls or variants.
MODEL_TRACKER = Table(
    "model_tracker",
    build_schema(
        *build_schema(feed=STRING),
        *_VEHICLE_SCHEMA,
        vehicle_id=LONG,
        last_updated=TIMESTAMP,
        record_count=LONG,
    ),
    key=("feed", *VEHICLE_KEY, "vehicle_id"),
)

# Last fetch time for each variant's rating, and whether the variant was rated.
RATING_TRACKER = Table(
    "rating_tracker",
    build_schema(
        vehicle_id=LONG,
        vehicle_description=STRING,
        model_year=LONG,
        make=STRING,
        model=STRING,
        last_updated=TIMESTAMP,
        fetched_ratings=BOOLEAN,
        rated=BOOLEAN,
    ),
    key=("vehicle_id",),
)

# The request keys that were due for fetching in each run.
ISSUED_REQUESTS = Table(
    "issued_requests", build_schema(*_REQUEST_SCHEMA, run_at=TIMESTAMP)
)

# Every raw response received during a crawl.
LANDED_RESPONSES = Table(
    "landed_responses", build_schema(*API_RESPONSES.schema, attempts=INT)
)

# Rejected records. A null `record_index` means the entire response body was rejected.
REJECTED_RESPONSES = Table(
    "rejected_responses",
    build_schema(
        feed=STRING, response_id=LONG, record_index=INT, reason=STRING, payload=STRING
    ),
)

# Records rejected by the latest load. A null `cells` means the entire file drop was rejected.
REJECTED_INVESTIGATIONS = Table(
    "rejected_investigations",
    build_schema(drop_id=LONG, reason=STRING, cells=ArrayType(STRING)),
)

# The rows in which the latest validation found a malformed year or date.
MALFORMED_VALUES = Table(
    "malformed_values",
    build_schema(table_name=STRING, column_name=STRING, value=STRING, row_json=STRING),
)

# Running counts used to compute the streaming complaint rate.
COMPLAINT_COUNTS = Table(
    "complaint_counts",
    build_schema(make=STRING, model_year=STRING, complaint_count=LONG),
    key=("make", "model_year"),
)

# Maps each complaint inserted by the response stream to the vehicles it was returned for.
COMPLAINT_SIGHTINGS = Table(
    "complaint_sightings",
    build_schema(*_VEHICLE_SCHEMA, odi_number=LONG),
    key=(*VEHICLE_KEY, "odi_number"),
)

# Running aggregates from the response stream for each requested vehicle.
VEHICLE_TALLY = Table(
    "vehicle_tally",
    build_schema(
        *_VEHICLE_SCHEMA,
        response_count=LONG,
        last_fetched_at=TIMESTAMP,
        last_response_id=LONG,
        record_count=LONG,
        new_complaints=LONG,
    ),
    key=VEHICLE_KEY,
    looked_up=True,
)

# Request attempt counts by outcome, per time window.
FETCH_HEALTH = Table(
    "fetch_health",
    build_schema(
        feed=STRING,
        endpoint=STRING,
        window_start=TIMESTAMP,
        try_count=LONG,
        good_count=LONG,
        unreadable_count=LONG,
        refused_count=LONG,
        unanswered_count=LONG,
    ),
    key=("feed", "endpoint", "window_start"),
)

# Complaints about an incident covered by a do-not-drive or park-outside recall.
RECALL_ALERTS = Table(
    "recall_alerts",
    build_schema(odi_number=LONG, campaign_number=STRING),
    key=("odi_number", "campaign_number"),
)

# How strongly a unigram or bigram in a complaint summary predicts a component.
COMPONENT_MODEL = Table(
    "component_model",
    build_schema(term=STRING, component=STRING, votes=LONG, cost=LONG),
    key=("term", "component"),
)

# The keys whose rows differ between two releases. Each dataset populates only its own key columns.
RELEASE_CHANGES = Table(
    "release_changes",
    build_schema(
        *build_schema(dataset=STRING, odi_number=LONG),
        *_VEHICLE_SCHEMA,
        vehicle_id=LONG,
        campaign_number=STRING,
        report_received_date=STRING,
        component=STRING,
        action_number=STRING,
        change_kind=STRING,
        old_rows=LONG,
        new_rows=LONG,
        changed_columns=STRING,
    ),
)

INPUT_TABLES = (
    COMPLAINTS,
    RATINGS,
    RECALLS,
    INVESTIGATIONS,
    CAR_SALES,
    INVESTIGATION_DROPS,
    API_RESPONSES,
    VEHICLE_CATALOG,
    MAKE_TRACKER,
    MODEL_TRACKER,
    RATING_TRACKER,
)

TABLES = (
    *INPUT_TABLES,
    COMPLAINT_RATE,
    MODEL_YEARS,
    ISSUED_REQUESTS,
    LANDED_RESPONSES,
    REJECTED_RESPONSES,
    REJECTED_INVESTIGATIONS,
    MALFORMED_VALUES,
    COMPLAINT_COUNTS,
    COMPLAINT_SIGHTINGS,
    VEHICLE_TALLY,
    FETCH_HEALTH,
    RECALL_ALERTS,
    COMPONENT_MODEL,
    RELEASE_CHANGES,
)
