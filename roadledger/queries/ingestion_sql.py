"""DuckDB reference SQL for the ingestion queries. Archive queries are omitted because DuckDB cannot read archives."""

from roadledger.queries.shared_sql import (
    FETCHED_COMPLAINTS,
    FETCHED_RATINGS,
    FETCHED_RECALLS,
)

_REQUEST_COLUMNS = "feed, endpoint, model_year, make, model, vehicle_id"


def request_urls_sql(requests: str) -> str:
    return f"""
    SELECT {_REQUEST_COLUMNS}, 'https://api.safety.example' || CASE
        WHEN feed = 'ratings' THEN '/SafetyRatings' || CASE endpoint
            WHEN 'years' THEN ''
            WHEN 'makes' THEN '/modelyear/' || y
            WHEN 'models' THEN '/modelyear/' || y || '/make/' || mk
            WHEN 'variants' THEN '/modelyear/' || y || '/make/' || mk || '/model/' || md
            WHEN 'records' THEN '/VehicleId/' || vehicle_id END
        WHEN feed IN ('complaints', 'recalls') THEN CASE endpoint
            WHEN 'years' THEN '/products/vehicle/modelYears?issueType=' || feed[1]
            WHEN 'makes' THEN '/products/vehicle/makes?modelYear=' || y || '&issueType=' || feed[1]
            WHEN 'models' THEN '/products/vehicle/models?modelYear=' || y || '&make=' || mk || '&issueType=' || feed[1]
            WHEN 'records' THEN '/' || feed || '/' || feed || 'ByVehicle?make=' || mk || '&model=' || md
                                || '&modelYear=' || y
            END
        END AS url
    FROM (SELECT *, url_encode(model_year) AS y, url_encode(make) AS mk, url_encode(model) AS md FROM ({requests}))
    """


REQUEST_URLS = request_urls_sql(
    f"SELECT DISTINCT {_REQUEST_COLUMNS} FROM api_responses"
)

FETCH_WITH_RETRIES = f"""
SELECT {_REQUEST_COLUMNS}, coalesce(answer.try, 3)::INT AS attempts, answer.response_id, answer.http_status, answer.body_text
FROM (
    SELECT {_REQUEST_COLUMNS},
           first(struct_pack(try, response_id, http_status, body_text) ORDER BY try)
               FILTER (try <= 3 AND http_status IS NOT NULL) AS answer
    FROM (SELECT *, row_number() OVER (PARTITION BY {_REQUEST_COLUMNS} ORDER BY fetched_at, response_id) AS try
          FROM api_responses)
    GROUP BY ALL)
"""

PARSE_COMPLAINT_RESPONSES = FETCHED_COMPLAINTS
PARSE_RATING_RESPONSES = FETCHED_RATINGS
PARSE_RECALL_RESPONSES = FETCHED_RECALLS

DICTIONARY_FIELDS = r"""
WITH sheets AS (
    SELECT drop_id, string_split(regexp_extract(dictionary_text,
        '(?s)Field#\s+Name\s+Type/Size\s+Description\s+-{6}\s+-{10}\s+-{9}\s+-{31}\s+(.*)', 1), chr(10)) AS lines
    FROM investigation_drops
), lines AS (
    SELECT drop_id, generate_subscripts(lines, 1) AS line_number,
           regexp_split_to_array(regexp_replace(unnest(lines), '^\s+|\s+$', '', 'g'), '\s\s+') AS pieces
    FROM sheets
)
SELECT drop_id, row_number() OVER (PARTITION BY drop_id ORDER BY line_number)::INT AS field_position,
       pieces[1] AS field_number, pieces[2] AS field_name, pieces[3] AS type_size, pieces[4] AS description
FROM lines WHERE len(pieces) = 4
"""
