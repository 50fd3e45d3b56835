"""DuckDB reference SQL for the compacted tables, complaint rates and published datasets."""

from roadledger.plans.publish import DATASETS
from roadledger.queries.shared_sql import (
    FIRST_COMPLAINTS,
    YEAR,
    first_complaints_sql,
    latest_ratings,
    csv_round_trip_sql,
    recalls_per_campaign_sql,
    recalls_per_component_sql,
)


def complaint_rate_sql(complaints: str) -> str:
    return f"""
    WITH sales AS (
        SELECT *, row_number() OVER () AS sales_row, string_split(regexp_replace(automaker, ',$', ''), ',') AS makes
        FROM car_sales
    ), counted AS (
        SELECT *, (SELECT count(*) FROM {complaints} c
                   WHERE c.make = s.make AND c.model_year = s.sales_year::VARCHAR) AS n
        FROM (SELECT *, unnest(makes) AS make FROM sales) s
    )
    SELECT umbrella AS parent, if(make = 'ORLUND VESKA', 'ORLUND-VESKA', make) AS make, sales_year AS model_year,
           sold_autos AS parent_autos_sold, world_rank,
           sum(n) OVER (PARTITION BY sales_row)::BIGINT AS parent_model_year_complaints,
           parent_model_year_complaints / nullif(sold_autos, 0) AS parent_model_year_percentage
    FROM counted QUALIFY parent_model_year_percentage > 0
    """


def car_models_sql(catalog: str) -> str:
    return f"""
    SELECT DISTINCT model_year, make, model FROM {catalog}
    WHERE feed = 'complaints' AND endpoint = 'models' AND {YEAR} >= 2019
    """


def _with_copy_count_sql(table: str, keys: str) -> str:
    return f"(SELECT *, count(*) OVER (PARTITION BY {keys}) AS copies FROM {table})"


COMPLAINT_RATE = complaint_rate_sql(f"({FIRST_COMPLAINTS})")

COMPACT_COMPLAINTS = first_complaints_sql(
    _with_copy_count_sql("complaints", "odi_number")
)
COMPACT_RATINGS = latest_ratings(_with_copy_count_sql("ratings", "vehicle_id"))
COMPACT_RECALLS = recalls_per_campaign_sql(
    _with_copy_count_sql("recalls", "campaign_number, model_year, make, model")
)

SQL_OVER_STORE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, model_year::VARCHAR AS model_year, count(*) AS row_count,
           count(*) FILTER (make = 'D''AVRENNE') AS make_count
    FROM {table} GROUP BY ALL
    """ for table in ("complaints", "recalls", "ratings", "investigations"))

_PUBLISHED = {
    name: csv_round_trip_sql(f"({query})", DATASETS[name].schema)
    for name, query in {
        "complaints": FIRST_COMPLAINTS,
        "car_models": car_models_sql("vehicle_catalog"),
        "ratings": latest_ratings(keys="model_year, make, model, vehicle_id"),
        "recalls": recalls_per_component_sql(),
        "investigations": "FROM investigations",
    }.items()
}

EXPORT_COMPLAINTS = _PUBLISHED["complaints"]
EXPORT_CAR_MODELS = _PUBLISHED["car_models"]
EXPORT_RATINGS = _PUBLISHED["ratings"]
EXPORT_RECALLS = _PUBLISHED["recalls"]
EXPORT_INVESTIGATIONS = _PUBLISHED["investigations"]

PUBLISH_DATASETS = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, unnest({DATASETS[name].schema.fieldNames()}) AS column_name,
           generate_subscripts(filled, 1)::INT AS column_position, row_count, unnest(filled) AS filled_count
    FROM (SELECT count(*) AS row_count,
                 [{", ".join(f"count({column})" for column in DATASETS[name].schema.fieldNames())}] AS filled
          FROM ({query}))
    """ for name, query in _PUBLISHED.items())
