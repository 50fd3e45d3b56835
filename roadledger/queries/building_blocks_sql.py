"""DuckDB reference SQL for the expected result of each building block query."""

from roadledger.queries import shared_sql, tracking_sql
from roadledger.queries.ingestion_sql import request_urls_sql
from roadledger.queries.shared_sql import (
    NEVER_FETCHED_TIME,
    PRODUCTS,
    RESPONSES,
    SALES_MAKES,
    LAST_UPDATED_AS_TEXT,
    YEAR,
)
from roadledger.schemas import VEHICLE_CATALOG

_RECORDS = shared_sql.explode_records_sql(f"({RESPONSES})")
_SELECT_TRACKER_FROM = f"SELECT * REPLACE ({LAST_UPDATED_AS_TEXT}) FROM"
_COMPONENTS = "string_split(regexp_replace(components, ',$', ''), ',')"

# Sources and sinks

RESPONSE_RECORDS = f"""
SELECT response_id, feed, endpoint, record_index, array_to_string(json_keys(record), ',') AS field_names
FROM ({_RECORDS})
"""
RESPONSE_RECORD_COUNTS = (
    f"SELECT response_id, len(records) AS record_count FROM ({RESPONSES})"
)
RATED_RESPONSES = f"""
SELECT response_id, vehicle_id, {tracking_sql.IS_RATED} AS rated
FROM ({RESPONSES}) WHERE feed = 'ratings' AND endpoint = 'records'
"""
LISTED_VARIANTS = shared_sql.parse_catalog_entries_sql(
    f"(FROM ({RESPONSES}) WHERE feed = 'ratings' AND endpoint = 'variants')"
)
APPENDED_RECALLS = f"""
FROM recalls UNION ALL SELECT * EXCLUDE (response_id, record_index) FROM ({shared_sql.FETCHED_RECALLS})
"""
REBUILT_MODEL_YEARS = (
    f"SELECT DISTINCT feed, model_year FROM vehicle_catalog WHERE {YEAR} IS NOT NULL"
)
COMPACTED_CATALOG = "SELECT DISTINCT * FROM vehicle_catalog"
STALE_VEHICLE_COUNTS = """
SELECT feed, make, count(*) AS vehicles, count(*) FILTER (last_updated < '2024-01-17 12:00:00') AS stale
FROM model_tracker GROUP BY ALL
"""
CATALOG_AS_CSV = shared_sql.csv_round_trip_sql(
    "vehicle_catalog", VEHICLE_CATALOG.schema
)

# Predicates

CATALOG_FROM_2019 = f"FROM vehicle_catalog WHERE {YEAR} >= 2019"
CATALOG_OF_PAST_YEARS = f"FROM vehicle_catalog WHERE {YEAR} BETWEEN 2017 AND 2023"
MAKES_STALE_SINCE_MIDNIGHT = (
    f"{_SELECT_TRACKER_FROM} make_tracker t WHERE t.last_updated < '2024-01-16'"
)
MODELS_STALE_FOR_FOUR_DAYS = f"{_SELECT_TRACKER_FROM} model_tracker t WHERE t.last_updated <= '2024-01-27 12:00:00'"
FETCHED_UNRATED_VARIANTS = (
    f"{_SELECT_TRACKER_FROM} rating_tracker WHERE fetched_ratings AND NOT rated"
)

# Columns and values

RATING_FIELDS = "SELECT * EXCLUDE (rating_updated_on) FROM ratings"
INVESTIGATIONS_AS_RECALLS = (
    "FROM investigations UNION ALL BY NAME (FROM recalls LIMIT 0)"
)
STAMPED_RATINGS = f"SELECT vehicle_id, overall_rating, rating_updated_on FROM ({shared_sql.FETCHED_RATINGS})"
INVESTIGATED_VEHICLES = """
SELECT action_number, campno AS campaign_number, mfr_name AS manufacturer, compname AS component,
       model_year, make, model
FROM investigations
"""
CATALOG_WITH_ALIASES = "SELECT * REPLACE (if(make = 'ORLUND VESKA', 'ORLUND-VESKA', make) AS make) FROM vehicle_catalog"
COMPONENT_LISTS = f"""
SELECT odi_number, len({_COMPONENTS})::INT AS entry_count, to_json({_COMPONENTS})::VARCHAR AS entries FROM complaints
"""
COMPONENT_ENTRIES = f"""
SELECT odi_number, generate_subscripts({_COMPONENTS}, 1)::INT - 1 AS component_position,
       unnest({_COMPONENTS}) AS component
FROM complaints
"""
FETCHED_PRODUCTS = f"""
SELECT response_id, record_index, {PRODUCTS} FROM ({_RECORDS}) WHERE feed = 'complaints' AND endpoint = 'records'
"""
CATALOG_YEAR_NUMBERS = f"SELECT *, {YEAR} AS year_number FROM vehicle_catalog"
RESET_MODEL_TRACKER = f"{_SELECT_TRACKER_FROM} (SELECT * REPLACE ({NEVER_FETCHED_TIME} AS last_updated) FROM model_tracker)"

_COMPLAINT_REQUESTS = (
    "SELECT *, 'records' AS endpoint FROM model_tracker WHERE feed = 'complaints'"
)
TRACKED_COMPLAINT_URLS = f"SELECT model_year, make, model, url FROM ({request_urls_sql(_COMPLAINT_REQUESTS)})"

# Joins and aggregates

UNTRACKED_MAKES = """
SELECT c.* FROM vehicle_catalog c ANTI JOIN make_tracker USING (feed, model_year, make)
WHERE endpoint = 'makes' AND model_year IS NOT NULL AND make IS NOT NULL
"""
UNRATED_VARIANTS = """
FROM vehicle_catalog ANTI JOIN (FROM rating_tracker WHERE rated) USING (vehicle_id) WHERE endpoint = 'variants'
"""
RECOUNTED_MODEL_TRACKER = f"""
SELECT t.* REPLACE ({LAST_UPDATED_AS_TEXT}, coalesce(n, record_count) AS record_count)
FROM model_tracker t LEFT JOIN (
    SELECT 'complaints' AS feed, model_year, make, model, count(DISTINCT odi_number) AS n FROM complaints GROUP BY ALL
) USING (feed, model_year, make, model)
"""
COMPLAINT_COUNTS = f"""
SELECT make, model_year, count(*) AS complaint_count FROM ({shared_sql.FIRST_COMPLAINTS}) GROUP BY ALL
"""
LISTED_MAKE_COUNTS = f"""
SELECT s.* EXCLUDE (make), s.make, sales_year::VARCHAR AS model_year, coalesce(complaint_count, 0) AS complaint_count
FROM ({SALES_MAKES}) s LEFT JOIN ({COMPLAINT_COUNTS}) c ON c.make = s.make AND c.model_year = sales_year::VARCHAR
"""
PARENT_COUNTS = f"""
SELECT *, (SELECT sum(complaint_count)::BIGINT
           FROM (SELECT DISTINCT automaker, sales_year, make_position, complaint_count FROM ({LISTED_MAKE_COUNTS})) m
           WHERE m.automaker = p.automaker AND m.sales_year IS NOT DISTINCT FROM p.sales_year) AS complaint_count
FROM car_sales p WHERE automaker IS NOT NULL
"""
PARENT_RATES = (
    f"SELECT *, complaint_count / nullif(sold_autos, 0) AS rate FROM ({PARENT_COUNTS})"
)
PARENTS_WITH_COMPLAINTS = f"FROM ({PARENT_RATES}) WHERE rate > 0"

# Deduplication

DISTINCT_INVESTIGATIONS = "SELECT DISTINCT * FROM investigations"
FIRST_COMPLAINTS = shared_sql.FIRST_COMPLAINTS
LATEST_RATINGS = shared_sql.latest_ratings()
LATEST_RATINGS_BY_MODEL = shared_sql.latest_ratings(
    keys="model_year, make, model, vehicle_id"
)
RECALLS_PER_CAMPAIGN = shared_sql.recalls_per_campaign_sql()
RECALLS_PER_COMPONENT = shared_sql.recalls_per_component_sql()

# Sorting, limits and unions

SAMPLED_VEHICLES = """
SELECT model_year, make, model FROM model_tracker WHERE model_year || make || model IS NOT NULL
GROUP BY model_year, make, model ORDER BY md5(concat_ws('|', 42, model_year, make, model)) LIMIT 500
"""
FIRST_UNRATED_VARIANTS = "SELECT DISTINCT vehicle_id FROM rating_tracker WHERE NOT rated ORDER BY vehicle_id LIMIT 50"
SORTED_RATINGS = "FROM ratings ORDER BY model_year, make, model, vehicle_id"
VARIANTS_BY_PROGRESS = """
SELECT vehicle_id, if(fetched_ratings, 'waiting', 'new') AS tier
FROM rating_tracker WHERE NOT (fetched_ratings AND rated)
"""
CATALOG_WITH_LISTED_VARIANTS = tracking_sql.merged_catalog("'variants'")

# Trackers

_ALL_VARIANTS = tracking_sql.new_variants(
    "vehicle_catalog", "(FROM rating_tracker LIMIT 0)"
)
INITIAL_RATING_TRACKER = (
    f"{_SELECT_TRACKER_FROM} ({tracking_sql.to_rating_tracker(_ALL_VARIANTS)})"
)
REGISTERED_MODEL_TRACKER = f"""
{_SELECT_TRACKER_FROM} (
    FROM model_tracker
    UNION ALL SELECT * EXCLUDE (endpoint, vehicle_description) FROM ({tracking_sql.new_models("vehicle_catalog")}))
"""

_LATEST_SUCCESSFUL_LISTINGS = f"""(
FROM ({RESPONSES}) WHERE endpoint = 'models'
QUALIFY row_number() OVER (PARTITION BY feed, model_year, make ORDER BY fetched_at DESC, response_id DESC) = 1
    AND records IS NOT NULL)
"""
MAKE_TRACKER_WITHOUT_FAILURES = f"""
{_SELECT_TRACKER_FROM} ({tracking_sql.updated_tracker("make_tracker", _LATEST_SUCCESSFUL_LISTINGS, "feed, model_year, make")})
"""
ACKNOWLEDGED_RATING_TRACKER = tracking_sql.ACKNOWLEDGE_RATINGS
