"""DuckDB reference SQL for the crawl tracking queries."""

from roadledger.queries.shared_sql import (
    NEVER_FETCHED_TIME,
    RESPONSES,
    RUN_TIME,
    LAST_UPDATED_AS_TEXT,
    YEAR,
    parse_catalog_entries_sql,
)

_FIRST_ENTRY_ORDER = (
    "ORDER BY feed, model_year, make, model, vehicle_id, vehicle_description"
)


def new_makes(catalog: str) -> str:
    return f"""
    SELECT *, {NEVER_FETCHED_TIME} AS last_updated, 0::BIGINT AS record_count
    FROM {catalog} ANTI JOIN make_tracker USING (feed, model_year, make)
    WHERE endpoint = 'makes' AND model_year IS NOT NULL AND make IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, model_year, make {_FIRST_ENTRY_ORDER}) = 1
    """


def new_models(catalog: str) -> str:
    return f"""
    SELECT *, {NEVER_FETCHED_TIME} AS last_updated, 0::BIGINT AS record_count
    FROM {catalog} c
    WHERE endpoint = 'models' AND model_year IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
      AND NOT EXISTS (
          FROM model_tracker t
          WHERE t.feed = c.feed AND t.model_year = c.model_year AND t.make = c.make AND t.model = c.model
            AND t.vehicle_id IS NOT DISTINCT FROM c.vehicle_id)
    QUALIFY row_number() OVER (PARTITION BY feed, model_year, make, model, vehicle_id {_FIRST_ENTRY_ORDER}) = 1
    """


def new_variants(catalog: str, tracker: str = "rating_tracker") -> str:
    return f"""
    SELECT *, {NEVER_FETCHED_TIME} AS last_updated, false AS fetched_ratings, false AS rated
    FROM {catalog} ANTI JOIN {tracker} USING (vehicle_id)
    WHERE endpoint = 'variants' AND vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id {_FIRST_ENTRY_ORDER}) = 1
    """


def to_rating_tracker(entries: str) -> str:
    return f"""
    SELECT vehicle_id, vehicle_description, ({YEAR})::BIGINT AS model_year, make, model,
           last_updated, fetched_ratings, rated
    FROM ({entries})
    """


def due_complaint_models(tracker: str) -> str:
    base_query = f"FROM {tracker} WHERE feed = 'complaints' AND make IS NOT NULL"
    return f"""
    (SELECT DISTINCT model_year, make, 'current' AS tier {base_query} AND {YEAR} >= 2024 AND last_updated < '2024-01-24')
    UNION ALL
    (SELECT model_year, make, 'backfill' {base_query}
     AND {YEAR} BETWEEN 2017 AND 2023 AND record_count = 0 AND last_updated < '2024-01-16'
     GROUP BY model_year, make ORDER BY md5(concat_ws('|', 42, model_year, make)) LIMIT 500)
    """


def due_complaints(tracker: str, day_offset: int = 0) -> str:
    base_query = f"FROM {tracker} WHERE feed = 'complaints' AND model IS NOT NULL AND {YEAR} >= 2017"
    as_of = f"{RUN_TIME} + INTERVAL {24 * day_offset} HOURS"
    return f"""
    (SELECT DISTINCT model_year, make, model, 'priority' AS tier {base_query}
     AND make = 'ZEVARRO' AND last_updated <= {as_of} - INTERVAL 24 HOURS)
    UNION ALL
    (SELECT model_year, make, model, 'sampled' {base_query}
     AND make <> 'ZEVARRO' AND last_updated <= {as_of} - INTERVAL 96 HOURS
     GROUP BY model_year, make, model ORDER BY md5(concat_ws('|', {42 + day_offset}, model_year, make, model)) LIMIT 400)
    """


def due_model_listings(tracker: str) -> str:
    return f"""
    SELECT DISTINCT feed, model_year, make FROM {tracker}
    WHERE feed IN ('ratings', 'recalls') AND make IS NOT NULL AND {YEAR} >= 2017 AND last_updated < '2024-01-16'
    """


def due_rating_variants(tracker: str) -> str:
    return f"""
    SELECT DISTINCT model_year, make, model
    FROM {tracker} ANTI JOIN (FROM rating_tracker WHERE rated) USING (vehicle_id)
    WHERE feed = 'ratings' AND make IS NOT NULL AND model IS NOT NULL AND {YEAR} >= 2024 AND last_updated < '2024-01-24'
    """


def due_ratings(tracker: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT vehicle_id,
               CASE WHEN bool_or(NOT fetched_ratings) THEN 'new'
                    WHEN bool_or(NOT rated AND model_year > 2024) THEN 'future'
                    WHEN bool_or(NOT rated AND model_year = 2024 AND last_updated < '2024-01-17') THEN 'recheck'
               END AS tier
        FROM {tracker} GROUP BY vehicle_id)
    WHERE tier IS NOT NULL
    QUALIFY tier <> 'recheck' OR row_number() OVER (PARTITION BY tier ORDER BY vehicle_id) <= 50
    """


def due_recalls(tracker: str) -> str:
    return f"""
    SELECT model_year, make, model FROM {tracker}
    WHERE feed = 'recalls' AND make IS NOT NULL AND model IS NOT NULL AND {YEAR} >= 2017 AND last_updated < '2024-01-17'
    GROUP BY model_year, make, model ORDER BY md5(concat_ws('|', 42, model_year, make, model)) LIMIT 750
    """


def updated_tracker(
    tracker: str, attempts: str, join_keys: str, as_of: str = RUN_TIME
) -> str:
    """Build SQL for a make or model tracker updated from `attempts`, which may include requests with no response."""
    return f"""
    SELECT t.* REPLACE (if(n IS NULL, t.last_updated, {as_of}) AS last_updated,
                        coalesce(n, t.record_count) AS record_count)
    FROM {tracker} t LEFT JOIN (
        SELECT {join_keys}, first(coalesce(len(records), 0) ORDER BY fetched_at DESC NULLS LAST, response_id DESC) AS n
        FROM {attempts} GROUP BY ALL) USING ({join_keys})
    """


def updated_rating_tracker(tracker: str, responses: str) -> str:
    return f"""
    SELECT t.* REPLACE (if(has_rating IS NULL, t.last_updated, {RUN_TIME}) AS last_updated,
                        t.fetched_ratings OR has_rating IS NOT NULL AS fetched_ratings,
                        coalesce(has_rating, t.rated) AS rated)
    FROM {tracker} t LEFT JOIN (
        SELECT vehicle_id, first({IS_RATED} ORDER BY fetched_at DESC, response_id DESC) AS has_rating
        FROM {responses} WHERE feed = 'ratings' AND endpoint = 'records' AND records IS NOT NULL GROUP BY ALL
    ) USING (vehicle_id)
    """


IS_RATED = "len(records) > 0 AND json_extract_string(records[1], '$.OverallRating') IS DISTINCT FROM 'Not Rated'"


def merged_catalog(endpoints: str) -> str:
    parsed_entries = parse_catalog_entries_sql(
        f"(FROM ({RESPONSES}) WHERE endpoint IN ({endpoints}))"
    )
    return f"""
    SELECT DISTINCT *, false AS is_new FROM vehicle_catalog
    UNION ALL SELECT *, true FROM ({parsed_entries} EXCEPT FROM vehicle_catalog)
    """


MERGE_CATALOGS = merged_catalog("'makes', 'models', 'variants'")

REGISTER_TRACKER_KEYS = f"""
SELECT tracker, feed, model_year, make, model, vehicle_id, vehicle_description, {LAST_UPDATED_AS_TEXT},
       record_count, fetched_ratings, rated
FROM (SELECT 'make' AS tracker, * FROM ({new_makes("vehicle_catalog")})
      UNION ALL BY NAME SELECT 'model' AS tracker, * FROM ({new_models("vehicle_catalog")})
      UNION ALL BY NAME SELECT 'rating' AS tracker, * FROM ({new_variants("vehicle_catalog")}))
"""

DUE_COMPLAINT_MODELS = due_complaint_models("make_tracker")
DUE_COMPLAINTS = due_complaints("model_tracker")
DUE_MODEL_LISTINGS = due_model_listings("make_tracker")
DUE_RATING_MODELS = f"FROM ({DUE_MODEL_LISTINGS}) WHERE feed = 'ratings'"
DUE_RECALL_MODELS = f"FROM ({DUE_MODEL_LISTINGS}) WHERE feed = 'recalls'"
DUE_RATING_VARIANTS = due_rating_variants("model_tracker")
DUE_RATINGS = due_ratings("rating_tracker")
DUE_RECALLS = due_recalls("model_tracker")

DUE_REQUESTS = f"""
SELECT 'complaints' AS feed, 'models' AS endpoint, model_year, make, NULL AS model, NULL AS vehicle_id
FROM ({DUE_COMPLAINT_MODELS})
UNION ALL SELECT 'complaints', 'records', model_year, make, model, NULL FROM ({DUE_COMPLAINTS})
UNION ALL SELECT feed, 'models', model_year, make, NULL, NULL FROM ({DUE_MODEL_LISTINGS})
UNION ALL SELECT 'ratings', 'variants', model_year, make, model, NULL FROM ({DUE_RATING_VARIANTS})
UNION ALL SELECT 'ratings', 'records', NULL, NULL, NULL, vehicle_id FROM ({DUE_RATINGS})
UNION ALL SELECT 'recalls', 'records', model_year, make, model, NULL FROM ({DUE_RECALLS})
"""

_MODEL_LISTING_RESPONSES = f"(FROM ({RESPONSES}) WHERE endpoint = 'models')"
_PER_VEHICLE_RESPONSES = (
    f"(FROM ({RESPONSES}) WHERE endpoint = if(feed = 'ratings', 'variants', 'records'))"
)

ACKNOWLEDGE_FETCHES = f"""
SELECT tracker, feed, model_year, make, model, vehicle_id, {LAST_UPDATED_AS_TEXT}, record_count
FROM (SELECT 'make' AS tracker, * FROM ({updated_tracker("make_tracker", _MODEL_LISTING_RESPONSES, "feed, model_year, make")})
      UNION ALL BY NAME
      SELECT 'model' AS tracker, *
      FROM ({updated_tracker("model_tracker", _PER_VEHICLE_RESPONSES, "feed, model_year, make, model")}))
"""

ACKNOWLEDGE_RATINGS = f"""
SELECT * REPLACE ({LAST_UPDATED_AS_TEXT}) FROM ({updated_rating_tracker("rating_tracker", f"({RESPONSES})")})
"""
