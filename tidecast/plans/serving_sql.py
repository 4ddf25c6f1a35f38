"""DuckDB SQL reference queries for ``plans.serving``."""

from tidecast.plans.ingest_sql import JSON_NUMBER_TYPES, record_start
from tidecast.plans.shared_sql import number

FORECAST_RESPONSE_PARSING = f"""
WITH files AS (
    SELECT file_id, json_extract(document, '$.request.instances[*]') AS instances,
           json_extract(document, '$.response.predictions[*]') AS predictions
    FROM (SELECT file_id, TRY_CAST(content AS JSON) AS document FROM landed_files WHERE feed = 'exchange')
),
pairs AS (
    SELECT file_id, CAST(i AS INTEGER) AS instance_no, predictions[i + 1] AS prediction,
           CAST(json_array_length(instances[i + 1], '$.target') AS BIGINT) AS n,
           {record_start("instances[i + 1]")} + to_hours(2 * n) AS first
    FROM (SELECT *, unnest(range(least(len(instances), len(predictions)))) AS i FROM files)
    WHERE json_type(instances[i + 1], '$.target') = 'ARRAY' AND first IS NOT NULL
),
members AS (
    SELECT file_id, instance_no, first, member, round({number("member")}, 6) AS level,
           json_extract(json_extract(prediction, '$.quantiles."' || member || '"'), '$[*]') AS elements
    FROM (SELECT *, unnest(json_keys(prediction, '$.quantiles')) AS member FROM pairs)
    UNION ALL
    SELECT file_id, instance_no, first, 'sample_' || k, NULL,
           json_extract(json_extract(prediction, '$.samples[' || k || ']'), '$[*]')
    FROM (SELECT *, unnest(range(CAST(json_array_length(prediction, '$.samples') AS BIGINT))) AS k FROM pairs)
)
SELECT file_id, instance_no, member, first + to_hours(2 * j) AS ts, level,
       CASE WHEN json_type(elements[j + 1]) IN {JSON_NUMBER_TYPES} THEN CAST(elements[j + 1] AS DOUBLE) END AS value
FROM (SELECT *, unnest(range(len(elements))) AS j FROM members)"""
