"""DuckDB reference SQL: exact values for approximate aggregates and ground-truth labels for model scores."""

from roadledger.queries.shared_sql import FIRST_COMPLAINTS, parse_date_sql

_FILED_DATE = parse_date_sql("date_complaint_filed")
_HELD_OUT = f"coalesce({_FILED_DATE} >= DATE '2023-07-01', true) AS held_out"

EXACT_DISTINCT_COUNTS = """
SELECT make, model_year, count(*) AS row_count, count(DISTINCT odi_number) AS complaints,
       count(DISTINCT nullif(vin, '')) AS vins
FROM complaints GROUP BY make, ROLLUP (model_year)
"""

SORTED_FILING_DELAYS = f"""
SELECT make, list(delay ORDER BY delay) AS delays
FROM (SELECT make, {_FILED_DATE} - {parse_date_sql("date_of_incident")} AS delay FROM ({FIRST_COMPLAINTS}))
WHERE delay >= 0 GROUP BY make
"""

EXACT_MENTIONS = f"""
SELECT make, model, component, count(DISTINCT odi_number) AS mentions
FROM (SELECT *, trim(unnest(string_split(components, ',')), ' ') AS component FROM ({FIRST_COMPLAINTS}))
WHERE component <> '' GROUP BY ALL
"""

CRASH_LABELS = f"SELECT odi_number, {_HELD_OUT}, crash FROM ({FIRST_COMPLAINTS})"

COMPONENT_LABELS = f"""
SELECT odi_number, {_HELD_OUT},
       nullif(nullif(trim(split_part(components, ',', 1), ' '), ''), 'UNKNOWN') AS stated_component
FROM ({FIRST_COMPLAINTS})
"""

RECALL_LABELS = f"""
SELECT model_year, make, model, count(*) AS complaint_count, coalesce(bool_or(recalled), false) AS recalled_2023
FROM ({FIRST_COMPLAINTS}) LEFT JOIN (
    SELECT DISTINCT model_year, make, model, true AS recalled
    FROM recalls WHERE year({parse_date_sql("report_received_date")}) = 2023
) USING (model_year, make, model)
WHERE model IS NOT NULL AND year({_FILED_DATE}) < 2023 GROUP BY ALL
"""

COMPLAINTS_PER_MODEL = (
    f"SELECT make, model, count(*) AS n FROM ({FIRST_COMPLAINTS}) GROUP BY ALL"
)
