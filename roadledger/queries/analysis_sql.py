"""DuckDB reference queries for the vehicle reports. These allow join fan-out that the Spark plans must avoid."""

from roadledger.queries.shared_sql import (
    FIRST_COMPLAINTS,
    SALES_MAKES,
    parse_date_sql,
    extract_field_sql,
    latest_ratings,
)

_COMMON_CTES = f"""
WITH once AS (
    SELECT *, {parse_date_sql("date_complaint_filed")} AS filed_on, date_trunc('month', filed_on)::DATE AS filed_month
    FROM ({FIRST_COMPLAINTS})
), mentions AS (
    SELECT DISTINCT odi_number, make, model, filed_month, component
    FROM (SELECT *, trim(unnest(string_split(components, ',')), ' ') AS component FROM once) WHERE component <> ''
), rated AS (
    SELECT model_year::VARCHAR AS model_year, make, model, count(*) AS variant_count,
           min(try_cast(overall_rating AS INT)) FILTER (overall_rating IN ('1', '2', '3', '4', '5')) AS stars,
           bool_and(forward_collision_warning IS NOT DISTINCT FROM 'Standard') AS warning_standard
    FROM ({latest_ratings()}) GROUP BY ALL
), cases AS (
    SELECT action_number, min({parse_date_sql("odate")}) AS opened_on, max({parse_date_sql("cdate")}) AS closed_on
    FROM investigations WHERE action_number IS NOT NULL GROUP BY ALL
)"""

COMPLAINT_PRODUCTS = f"""{_COMMON_CTES},
listed AS (
    SELECT *, unnest(items) AS record, generate_subscripts(items, 1)::INT - 1 AS product_index
    FROM (SELECT *, CASE WHEN json_valid(products) THEN json_extract(products, '$[*]') END AS items FROM once))
SELECT odi_number, product_index, {extract_field_sql("type")} AS product_type, {extract_field_sql("productYear")} AS product_year,
       {extract_field_sql("productMake")} AS product_make, {extract_field_sql("productModel")} AS product_model,
       {extract_field_sql("manufacturer")} AS product_manufacturer,
       coalesce(product_year = model_year AND product_make = make AND product_model = model, false)
           AS is_requested_vehicle
FROM listed
"""

COMPLAINT_HARM_TOTALS = f"""{_COMMON_CTES}
SELECT CASE grouping(make, model, model_year) WHEN 0 THEN 'vehicle' WHEN 1 THEN 'model' WHEN 3 THEN 'make'
            ELSE 'all' END AS grain,
       make, model, model_year, count(*) AS complaint_count, count(*) FILTER (crash) AS crash_count,
       count(*) FILTER (fire) AS fire_count, coalesce(sum(number_of_injuries), 0)::BIGINT AS injuries,
       coalesce(sum(number_of_deaths), 0)::BIGINT AS deaths
FROM once GROUP BY ROLLUP (make, model, model_year)
"""

TOP_COMPONENTS = f"""{_COMMON_CTES}
SELECT make, model, row_number() OVER (PARTITION BY make, model ORDER BY n DESC, component)::INT AS component_rank,
       component, n AS complaint_count,
       n / (SELECT count(*) FROM once WHERE once.make = m.make AND once.model IS NOT DISTINCT FROM m.model)
           AS complaint_share
FROM (SELECT make, model, component, count(*) AS n FROM mentions GROUP BY ALL) m
QUALIFY component_rank <= 3
"""

PRIORITY_MAKE_TREND = f"""{_COMMON_CTES},
months AS (
    SELECT component, filed_month, count(*) FILTER (make = 'ZEVARRO') AS priority_count,
           count(*) FILTER (make <> 'ZEVARRO') AS other_count
    FROM mentions WHERE filed_month IS NOT NULL GROUP BY ALL)
SELECT *, sum(priority_count) OVER past_year / sum(priority_count + other_count) OVER past_year AS priority_share_12m,
       sum(priority_count) OVER (PARTITION BY component ORDER BY filed_month)::BIGINT AS priority_total
FROM months
WINDOW past_year AS (PARTITION BY component ORDER BY filed_month RANGE INTERVAL 11 MONTHS PRECEDING)
"""

COMPLAINT_SPIKES = f"""{_COMMON_CTES}
SELECT *, coalesce(sum(complaint_count) OVER (
           PARTITION BY make, model ORDER BY filed_month
           RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING), 0)::BIGINT AS prior_count
FROM (SELECT make, model, filed_month, count(*) AS complaint_count FROM once WHERE filed_month IS NOT NULL GROUP BY ALL)
QUALIFY complaint_count >= 5 AND 4 * complaint_count >= prior_count
"""

RECALLS_WITH_INVESTIGATIONS = f"""{_COMMON_CTES}
SELECT r.*, c.action_number IS NOT NULL AS investigation_found, opened_on, closed_on,
       (reported_on - opened_on)::INT AS days_to_recall
FROM (SELECT campaign_number, action_number, count(DISTINCT (model_year, make, model)) AS vehicle_count,
             min({parse_date_sql("report_received_date")}) AS reported_on
      FROM recalls WHERE campaign_number <> '' AND action_number <> '' GROUP BY ALL) r
LEFT JOIN cases c ON c.action_number = r.action_number
"""

INVESTIGATION_OUTCOMES = f"""{_COMMON_CTES}
SELECT c.*, (coalesce(closed_on, DATE '2024-01-31') - opened_on)::INT AS days_open,
       count(DISTINCT campno) AS campaigns_named, count(DISTINCT campaign_number) AS campaigns_found,
       count(DISTINCT (model_year, make, model)) FILTER (campaign_number IS NOT NULL) AS recalled_vehicles,
       min({parse_date_sql("report_received_date")}) AS first_recall_on
FROM cases c
JOIN (SELECT DISTINCT action_number, nullif(campno, '') AS campno FROM investigations) USING (action_number)
LEFT JOIN recalls ON campaign_number = campno
GROUP BY ALL
"""

COMPLAINTS_AROUND_RECALLS = f"""{_COMMON_CTES}
SELECT campaign_number, reported_on, count(*) FILTER (reported_on - filed_on BETWEEN 1 AND 180) AS before_count,
       count(*) FILTER (filed_on - reported_on BETWEEN 0 AND 179) AS after_count
FROM (SELECT DISTINCT campaign_number, model_year, make, model,
             min({parse_date_sql("report_received_date")}) OVER (PARTITION BY campaign_number) AS reported_on
      FROM recalls WHERE campaign_number IS NOT NULL)
LEFT JOIN once USING (model_year, make, model)
WHERE reported_on IS NOT NULL GROUP BY ALL
"""

COMPLAINTS_BEFORE_INVESTIGATIONS = f"""{_COMMON_CTES}
SELECT action_number, opened_on, count(odi_number) AS complaint_count,
       coalesce(sum(number_of_injuries), 0)::BIGINT AS injuries, coalesce(sum(number_of_deaths), 0)::BIGINT AS deaths,
       (opened_on - min(filed_on))::INT AS warning_days
FROM cases JOIN (SELECT DISTINCT action_number, model_year, make, model FROM investigations) v USING (action_number)
LEFT JOIN once o ON o.model_year = v.model_year AND o.make = v.make AND o.model = v.model AND filed_on < opened_on
WHERE opened_on IS NOT NULL GROUP BY action_number, opened_on
"""

VEHICLE_SAFETY_PROFILE = f"""{_COMMON_CTES}
SELECT model_year, make, model,
       coalesce(COLUMNS(['complaint_count', 'crash_count', 'injuries', 'campaign_count', 'investigation_count',
                         'variant_count']), 0)::BIGINT,
       stars AS lowest_stars
FROM (SELECT DISTINCT model_year, make, model FROM vehicle_catalog
      WHERE feed = 'complaints' AND endpoint = 'models' AND model_year || make || model IS NOT NULL)
NATURAL LEFT JOIN (SELECT model_year, make, model, count(*) AS complaint_count, count(*) FILTER (crash) AS crash_count,
                          sum(number_of_injuries) AS injuries FROM once GROUP BY ALL)
NATURAL LEFT JOIN (SELECT model_year, make, model, count(DISTINCT campaign_number) AS campaign_count
                   FROM recalls GROUP BY ALL)
NATURAL LEFT JOIN (SELECT model_year, make, model, count(DISTINCT action_number) AS investigation_count
                   FROM investigations GROUP BY ALL)
NATURAL LEFT JOIN rated
"""

HARM_BY_RATING = f"""{_COMMON_CTES}
SELECT stars, warning_standard, count(*) AS complaint_count, count(*) FILTER (crash) AS crash_count,
       coalesce(sum(number_of_injuries) FILTER (crash), 0)::BIGINT AS crash_injuries,
       crash_injuries / nullif(crash_count, 0) AS injuries_per_crash
FROM once LEFT JOIN rated USING (model_year, make, model) GROUP BY stars, warning_standard
"""

RATING_HISTORY = """
WITH seen AS (
    SELECT vehicle_id, rating_updated_on, min(overall_rating) AS overall_rating FROM ratings GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER in_order AS n, count(*) OVER (PARTITION BY vehicle_id) AS of_n,
           lag(overall_rating) OVER in_order AS previous_rating
    FROM seen WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY rating_updated_on)
)
SELECT vehicle_id, rating_updated_on AS valid_from, lead(rating_updated_on) OVER starts AS valid_to,
       overall_rating, previous_rating, coalesce(lead(n) OVER starts, of_n + 1) - n AS observations
FROM numbered WHERE n = 1 OR overall_rating IS DISTINCT FROM previous_rating
WINDOW starts AS (PARTITION BY vehicle_id ORDER BY n)
"""

SALES_COVERAGE = f"""{_COMMON_CTES},
listed AS (SELECT make, sales_year::VARCHAR AS model_year, umbrella FROM ({SALES_MAKES})),
counts AS (
    SELECT make, model_year, count(*) AS complaint_count,
           count(*) / sum(count(*)) OVER (PARTITION BY model_year) AS year_share
    FROM once WHERE model_year IN (SELECT sales_year::VARCHAR FROM car_sales) GROUP BY make, model_year)
SELECT *, (
    SELECT min(umbrella) FROM listed l
    WHERE l.model_year = c.model_year
      AND translate(trim(l.make, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(c.make, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS likely_parent
FROM counts c ANTI JOIN listed USING (make, model_year)
"""

PARENT_SCORECARD = f"""{_COMMON_CTES},
parents AS (
    SELECT umbrella AS parent, sales_year, max(sold_autos) AS autos_sold,
           flatten(list(string_split(automaker, ','))) AS makes
    FROM car_sales WHERE umbrella IS NOT NULL AND sales_year IS NOT NULL AND sold_autos > 0 GROUP BY ALL
), counted AS (
    SELECT parent, sales_year AS model_year, autos_sold,
           (SELECT count(*) FROM once r
            WHERE r.model_year = sales_year::VARCHAR AND make <> '' AND make IN makes) AS complaint_count,
           (SELECT count(DISTINCT campaign_number) FROM recalls r
            WHERE r.model_year = sales_year::VARCHAR AND make <> '' AND make IN makes) AS campaign_count,
           (SELECT count(DISTINCT action_number) FROM investigations r
            WHERE r.model_year = sales_year::VARCHAR AND make <> '' AND make IN makes) AS investigation_count
    FROM parents)
SELECT *, 100000 * complaint_count / autos_sold AS complaints_per_100k,
       rank() OVER (PARTITION BY model_year ORDER BY complaints_per_100k DESC)::INT AS rate_rank
FROM counted
"""
