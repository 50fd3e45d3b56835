"""DuckDB reference SQL for the monitoring queries."""

from roadledger.queries.shared_sql import (
    FIRST_COMPLAINTS,
    RESPONSES,
    RUN_TIME,
    YEAR,
    parse_complaints_sql,
    parse_date_sql,
    extract_field_sql,
    recalls_per_campaign_sql,
    explode_records_sql,
    string_literals_sql,
)
from roadledger.queries.tracking_sql import DUE_REQUESTS
from roadledger.schemas import COMPLAINTS
from roadledger.sources.field_names import RATING_FIELDS

TRACKER_FRESHNESS = f"""
WITH keys AS (
    SELECT 'make' AS tracker, feed, model_year, last_updated FROM make_tracker
    UNION ALL SELECT 'model', feed, model_year, last_updated FROM model_tracker
    UNION ALL SELECT 'rating', 'ratings', model_year::VARCHAR, last_updated FROM rating_tracker
), aged AS (
    SELECT *, CASE WHEN last_updated >= '1900-01-01'
                   THEN floor((epoch_us({RUN_TIME}) - epoch_us(last_updated)) / 86400000000)::BIGINT END AS age
    FROM keys
)
SELECT tracker, feed, model_year, count(*) AS row_count, count(*) - count(age) AS never_fetched,
       count(*) FILTER (age > 45) AS overdue, max(age) AS max_age_days, avg(age) AS mean_age_days
FROM aged GROUP BY ALL
"""

CRAWL_BACKLOG = f"""
WITH over_cap AS (
    SELECT feed, 'models' AS endpoint, count(DISTINCT (model_year, make)) - 500 AS excess FROM make_tracker
    WHERE feed = 'complaints' AND make IS NOT NULL AND {YEAR} BETWEEN 2017 AND 2023
      AND record_count = 0 AND last_updated < '2024-01-16'
    GROUP BY feed
    UNION ALL
    SELECT feed, 'records', count(DISTINCT (model_year, make, model)) - if(feed = 'recalls', 750, 400)
    FROM model_tracker
    WHERE make || model IS NOT NULL AND {YEAR} >= 2017
      AND (feed = 'recalls' AND last_updated < '2024-01-17'
           OR feed = 'complaints' AND make <> 'ZEVARRO' AND last_updated <= '2024-01-27 12:00:00')
    GROUP BY feed
    UNION ALL
    SELECT 'ratings', 'records', count(*) - 50
    FROM (SELECT vehicle_id FROM rating_tracker WHERE NOT rated AND model_year = 2024 AND last_updated < '2024-01-17'
          EXCEPT SELECT vehicle_id FROM rating_tracker WHERE NOT fetched_ratings OR NOT rated AND model_year > 2024)
)
SELECT feed, endpoint, count(*) + greatest(max(excess), 0) AS waiting_keys, count(*) AS taken_keys,
       greatest(max(excess), 0) AS deferred_keys
FROM ({DUE_REQUESTS}) LEFT JOIN over_cap USING (feed, endpoint) GROUP BY feed, endpoint
"""

_MISSING_RATING_FIELDS = f"""
array_to_string([name FOR name IN [{string_literals_sql(RATING_FIELDS.values())}] IF name NOT IN json_keys(record)], ', ')
"""

QUARANTINE_SUMMARY = f"""
WITH answers AS (FROM ({RESPONSES}) WHERE endpoint = 'records' AND http_status = 200),
unpacked AS (SELECT * REPLACE (coalesce(record, 'null') AS record) FROM ({explode_records_sql("answers")})),
reasons AS (
    SELECT feed, response_id, 'no readable list' AS reason FROM answers WHERE records IS NULL
    UNION ALL
    SELECT feed, response_id, CASE
        WHEN feed = 'complaints' AND {extract_field_sql("odiNumber", "bigint")} IS NULL THEN 'no odi_number'
        WHEN feed = 'ratings' AND {_MISSING_RATING_FIELDS} <> '' THEN 'missing fields: ' || {_MISSING_RATING_FIELDS}
        WHEN feed = 'ratings' AND {extract_field_sql("VehicleId", "bigint")} IS NULL THEN 'VehicleId is not an integer' END
    FROM unpacked
)
SELECT feed, reason, count(*) AS rejected_count, count(DISTINCT response_id) AS response_count,
       min(response_id) AS example_response_id
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""

TRACKER_RECONCILIATION = """
WITH stored AS (
    SELECT struct_pack(model_year, make, model) AS vehicle, count(DISTINCT odi_number) AS n FROM complaints GROUP BY ALL
), tracked AS (
    SELECT struct_pack(model_year, make, model) AS vehicle, max(record_count) AS tracked_count
    FROM model_tracker WHERE feed = 'complaints' GROUP BY ALL
)
SELECT unnest(coalesce(s.vehicle, t.vehicle)), coalesce(n, 0) AS stored_count, tracked_count,
       CASE WHEN tracked_count IS NULL THEN 'untracked' WHEN stored_count < tracked_count THEN 'missing'
            ELSE 'surplus' END AS verdict
FROM stored s FULL JOIN tracked t ON s.vehicle IS NOT DISTINCT FROM t.vehicle
WHERE stored_count IS DISTINCT FROM tracked_count
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT feed, endpoint, record, count(*) OVER (PARTITION BY feed, endpoint) AS records
    FROM ({explode_records_sql(f"({RESPONSES})")}) WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT feed, endpoint, records, field.key AS field_name,
           CASE field.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
                WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
    FROM objects, json_each(record) AS field
)
SELECT feed, endpoint, field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
       any_value(records) - count(*) AS absent_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types
FROM fields GROUP BY ALL
"""

VANISHED_MODELS = f"""
WITH good AS (FROM ({RESPONSES}) WHERE endpoint = 'models' AND records IS NOT NULL),
listed AS (
    SELECT feed, model_year, make, if(feed = 'ratings', {extract_field_sql("Model")}, {extract_field_sql("model")}) AS model
    FROM ({explode_records_sql("good")}))
SELECT feed, model_year, make, model, checked_at
FROM (SELECT feed, model_year, make, model FROM vehicle_catalog WHERE endpoint = 'models' AND model IS NOT NULL
      EXCEPT FROM listed)
NATURAL JOIN (SELECT feed, model_year, make, max(fetched_at) AS checked_at FROM good GROUP BY ALL)
"""

_VALIDATED_COLUMNS = {
    "complaints": ("model_year", "date_of_incident", "date_complaint_filed"),
    "recalls": ("model_year", "report_received_date"),
    "investigations": ("model_year", "odate", "cdate"),
    "vehicle_catalog": ("model_year",),
}

VALIDATE_DECLARED_TYPES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(text) AS missing_count,
           count(text) - count(parsed) AS malformed_count, count(parsed) AS valid_count,
           min(text) FILTER (parsed IS NULL) AS first_malformed
    FROM (SELECT nullif({column}, '') AS text, {YEAR if column == "model_year" else parse_date_sql(column)} AS parsed FROM {table})
    """ for table, columns in _VALIDATED_COLUMNS.items() for column in columns)

COMPLAINT_CONFLICTS = """
SELECT odi_number, count(*) AS copies, count(DISTINCT (model_year, make, model)) AS vehicle_count,
       count(DISTINCT make) AS make_count,
       count(DISTINCT (manufacturer, crash, fire, number_of_injuries, number_of_deaths, date_of_incident,
                       date_complaint_filed, vin, components, summary, products)) AS version_count,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM complaints GROUP BY odi_number HAVING vehicle_count > 1 OR version_count > 1
"""

RECALL_CONFLICTS = f"""
SELECT r.campaign_number, r.model_year, r.make, r.model, count(*) AS copies,
       count(DISTINCT [r.component]) FILTER (r.component IS DISTINCT FROM kept.component) AS lost_components,
       count(DISTINCT r.action_number) FILTER (r.action_number IS DISTINCT FROM kept.action_number)
           AS lost_action_numbers
FROM recalls r JOIN ({recalls_per_campaign_sql()}) kept
  ON (r.campaign_number, r.model_year, r.make, r.model)
     IS NOT DISTINCT FROM (kept.campaign_number, kept.model_year, kept.make, kept.model)
GROUP BY ALL HAVING lost_components + lost_action_numbers > 0
"""

MAKE_SPELLINGS = """
SELECT make, count(*) AS row_count, first(make) OVER alike AS usual_make, first(count(*)) OVER alike AS usual_row_count
FROM (SELECT make FROM complaints UNION ALL SELECT make FROM ratings
      UNION ALL SELECT make FROM recalls UNION ALL SELECT make FROM investigations)
GROUP BY make
WINDOW alike AS (PARTITION BY translate(make, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                 ORDER BY count(*) DESC, make)
QUALIFY make <> usual_make
"""

_REVISABLE_COLUMNS = COMPLAINTS.columns[1:11]

COMPLAINT_REVISIONS = f"""
WITH both_days AS (SELECT *, 1 AS day FROM api_responses UNION ALL SELECT *, 2 FROM next_day_responses),
latest AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY day, response_id) AS response_id)
    FROM (
        FROM (WITH api_responses AS (FROM both_days) {RESPONSES})
        WHERE feed = 'complaints' AND endpoint = 'records' AND records IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY model_year, make, model ORDER BY day DESC, fetched_at DESC, response_id DESC) = 1)),
listed AS (
    FROM ({parse_complaints_sql("latest")})
    QUALIFY row_number() OVER (PARTITION BY response_id, odi_number ORDER BY record_index) = 1)
SELECT odi_number, model_year, make, model, if(c.response_id IS NULL, 'unlisted', 'revised') AS verdict,
       fetched_at AS checked_at,
       if(c.response_id IS NULL, NULL,
          concat_ws(',', {", ".join(f"if(s.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)" for name in _REVISABLE_COLUMNS)})
       ) AS changed_columns,
       c.number_of_injuries - s.number_of_injuries AS injuries_change,
       c.number_of_deaths - s.number_of_deaths AS deaths_change
FROM ({FIRST_COMPLAINTS}) s JOIN latest USING (model_year, make, model)
LEFT JOIN listed c USING (model_year, make, model, odi_number)
WHERE changed_columns IS DISTINCT FROM ''
"""
