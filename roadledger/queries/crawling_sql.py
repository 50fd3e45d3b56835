"""DuckDB reference SQL for the expected results of end-to-end crawls."""

from collections.abc import Sequence

from roadledger.queries import tracking_sql as steps
from roadledger.queries.datasets_sql import car_models_sql, complaint_rate_sql
from roadledger.queries.shared_sql import (
    RESPONSES,
    RUN_TIME,
    LAST_UPDATED_AS_TEXT,
    YEAR,
    parse_complaints_sql,
    parse_catalog_entries_sql,
    first_complaints_sql,
    latest_ratings,
    parse_ratings_sql,
    parse_recalls_sql,
    recalls_per_campaign_sql,
    recalls_per_component_sql,
    string_literals_sql,
)

_ALL_FEEDS = ("complaints", "ratings", "recalls")
_STORED_TABLES = (
    "vehicle_catalog",
    "make_tracker",
    "model_tracker",
    "rating_tracker",
    "complaints",
    "ratings",
    "recalls",
)


def _recorded_responses_sql(requests: str) -> str:
    """Build SQL that selects every recorded attempt for the given requests.

    `requests` must have these columns, in order: feed, endpoint, model_year, make, model, vehicle_id.
    """
    return f"""
    FROM responses r SEMI JOIN {requests} q(feed, endpoint, model_year, make, model, vehicle_id)
      ON r.feed = q.feed AND r.endpoint = q.endpoint AND r.model_year IS NOT DISTINCT FROM q.model_year::VARCHAR
     AND r.make IS NOT DISTINCT FROM q.make::VARCHAR AND r.model IS NOT DISTINCT FROM q.model::VARCHAR
     AND r.vehicle_id IS NOT DISTINCT FROM q.vehicle_id
    """


def build_refresh_ctes(feeds: Sequence[str], from_nothing: bool = False) -> str:
    """Build a `WITH` clause where each `new_<table>` CTE holds that table's state after refreshing `feeds`."""
    feed_filter = f"feed IN ({string_literals_sql(feeds)})"
    empty_table_ctes = "".join(
        f"{table} AS (FROM main.{table} LIMIT 0), "
        for table in _STORED_TABLES
        if from_nothing
    )
    return f"""
    WITH {empty_table_ctes}
    responses AS ({RESPONSES}),

    year_answers AS ({_recorded_responses_sql(f"(SELECT unnest({list(feeds)}), 'years', NULL, NULL, NULL, NULL)")}),
    year_keys AS (
        SELECT feed, 'makes', model_year, NULL, NULL, NULL FROM ({parse_catalog_entries_sql("year_answers")})
        WHERE {YEAR} >= if(feed = 'complaints', 2016, 2019)),
    with_makes AS (FROM vehicle_catalog UNION {parse_catalog_entries_sql(f"({_recorded_responses_sql('year_keys')})")}),

    makes AS (
        FROM make_tracker UNION ALL
        SELECT feed, model_year, make, last_updated, record_count
        FROM ({steps.new_makes("with_makes")}) WHERE {feed_filter}),
    make_keys AS (
        SELECT feed, 'models' AS endpoint, model_year, make, NULL AS model, NULL AS vehicle_id
        FROM ({steps.due_model_listings("makes")}
              UNION ALL SELECT 'complaints', model_year, make FROM ({steps.due_complaint_models("makes")}))
        WHERE {feed_filter}),
    make_answers AS ({_recorded_responses_sql("make_keys")}),
    with_models AS (FROM with_makes UNION {parse_catalog_entries_sql("make_answers")}),

    models AS (
        FROM model_tracker UNION ALL
        SELECT * EXCLUDE (endpoint, vehicle_description) FROM ({steps.new_models("with_models")}) WHERE {feed_filter}),
    model_keys AS (
        SELECT feed, if(feed = 'ratings', 'variants', 'records') AS endpoint,
               model_year, make, model, NULL AS vehicle_id
        FROM (SELECT 'complaints' AS feed, model_year, make, model FROM ({steps.due_complaints("models")})
              UNION ALL SELECT 'ratings', * FROM ({steps.due_rating_variants("models")})
              UNION ALL SELECT 'recalls', * FROM ({steps.due_recalls("models")}))
        WHERE {feed_filter}),
    model_answers AS ({_recorded_responses_sql("model_keys")}),
    new_vehicle_catalog AS (FROM with_models UNION {parse_catalog_entries_sql("(FROM model_answers WHERE feed = 'ratings')")}),

    variants AS (
        FROM rating_tracker UNION ALL
        {steps.to_rating_tracker(steps.new_variants(f"(FROM new_vehicle_catalog WHERE {feed_filter})"))}),
    variant_keys AS (
        SELECT 'ratings' AS feed, 'records', NULL, NULL, NULL, vehicle_id FROM ({steps.due_ratings("variants")})
        WHERE {feed_filter}),
    variant_answers AS ({_recorded_responses_sql("variant_keys")}),

    make_tries AS (FROM make_answers UNION ALL BY NAME FROM make_keys),
    model_tries AS (FROM model_answers UNION ALL BY NAME FROM model_keys),
    new_make_tracker AS ({steps.updated_tracker("makes", "make_tries", "feed, model_year, make")}),
    new_model_tracker AS ({steps.updated_tracker("models", "model_tries", "feed, model_year, make, model")}),
    new_rating_tracker AS ({steps.updated_rating_tracker("variants", "variant_answers")}),

    all_complaints AS (
        FROM complaints UNION ALL
        SELECT * EXCLUDE (response_id, record_index), {RUN_TIME} FROM ({parse_complaints_sql("model_answers")})
        WHERE odi_number IS NOT NULL),
    all_ratings AS (
        FROM ratings UNION ALL SELECT * EXCLUDE (response_id, record_index) FROM ({parse_ratings_sql("variant_answers")})),
    all_recalls AS (
        FROM recalls UNION ALL SELECT * EXCLUDE (response_id, record_index) FROM ({parse_recalls_sql("model_answers")})),
    new_complaints AS ({first_complaints_sql("all_complaints")}),
    new_ratings AS ({latest_ratings("all_ratings")}),
    new_recalls AS ({recalls_per_campaign_sql("all_recalls")})
    """


REFRESH_COMPLAINTS = f"{build_refresh_ctes(['complaints'])} FROM new_complaints"
REFRESH_RATINGS = f"{build_refresh_ctes(['ratings'])} FROM new_ratings"
REFRESH_RECALLS = f"{build_refresh_ctes(['recalls'])} FROM new_recalls"

FIRST_RUN = f"""
{build_refresh_ctes(_ALL_FEEDS, from_nothing=True)}
SELECT tracker, feed, model_year, make, model, vehicle_id, {LAST_UPDATED_AS_TEXT}, record_count, fetched_ratings, rated
FROM (SELECT 'make' AS tracker, * FROM new_make_tracker
      UNION ALL BY NAME SELECT 'model' AS tracker, * FROM new_model_tracker
      UNION ALL BY NAME
      SELECT 'rating' AS tracker, 'ratings' AS feed, * REPLACE (model_year::VARCHAR AS model_year)
      FROM new_rating_tracker)
"""

_OUTPUTS = {
    "complaints": "new_complaints",
    "car_models": f"({car_models_sql('new_vehicle_catalog')})",
    "ratings": "new_ratings",
    "recalls": f"({recalls_per_component_sql('new_recalls')})",
    "complaint_rate": f"({complaint_rate_sql('new_complaints')})",
    **{
        table: f"new_{table}"
        for table in (
            "vehicle_catalog",
            "make_tracker",
            "model_tracker",
            "rating_tracker",
        )
    },
}

DAILY_RUN_WITHOUT_INVESTIGATIONS = build_refresh_ctes(_ALL_FEEDS) + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output_name, count(*) AS row_count, count(DISTINCT nullif(make, '')) AS make_count,
           {f"count(*) FILTER (last_updated = {RUN_TIME})" if name.endswith("tracker") else "NULL"} AS refreshed_count
    FROM {relation}
    """ for name, relation in _OUTPUTS.items()
)

BACKFILL_RATINGS = f"""
WITH responses AS ({RESPONSES}),
vehicles AS (
    SELECT feed, 'variants', model_year, make, model, NULL FROM model_tracker
    WHERE feed = 'ratings' AND {YEAR} BETWEEN 2017 AND 2023 AND make IS NOT NULL AND model IS NOT NULL),
lacking AS (
    SELECT feed, 'records', NULL, NULL, NULL, vehicle_id
    FROM ({parse_catalog_entries_sql(f"({_recorded_responses_sql('vehicles')})")}) ANTI JOIN ratings USING (vehicle_id) WHERE vehicle_id IS NOT NULL),
fetched AS (
    SELECT * EXCLUDE (response_id, record_index)
    FROM ({parse_ratings_sql(f"({_recorded_responses_sql('lacking')})")}) WHERE vehicle_id NOT IN (SELECT vehicle_id FROM ratings))
{latest_ratings("fetched")}
"""


def _build_catch_up_day_ctes(day: int) -> str:
    run_time = f"{RUN_TIME} + INTERVAL {24 * day} HOURS"
    attempts = f"(({_recorded_responses_sql(f'keys_{day}')}) UNION ALL BY NAME FROM keys_{day})"
    return f"""
    keys_{day} AS MATERIALIZED (
        SELECT 'complaints' AS feed, 'records' AS endpoint, model_year, make, model, NULL AS vehicle_id, {run_time} AS run_at
        FROM ({steps.due_complaints(f"tracker_{day}", day)})),
    tracker_{day + 1} AS MATERIALIZED (
        {steps.updated_tracker(f"tracker_{day}", attempts, "feed, model_year, make, model", run_time)})
    """


CATCH_UP_WEEK = f"""
WITH responses AS ({RESPONSES}), tracker_0 AS (FROM model_tracker), {", ".join(map(_build_catch_up_day_ctes, range(7)))}
SELECT model_year, make, model, count(DISTINCT run_at)::INT AS fetch_count,
       min(run_at) AS first_fetched, max(run_at) AS last_fetched, max(record_count) AS record_count
FROM ({" UNION ALL ".join(f"FROM keys_{day}" for day in range(7))}) JOIN tracker_7 USING (feed, model_year, make, model)
GROUP BY ALL
"""
