"""DuckDB SQL reference queries for ``plans.ingest``."""

from tidecast.plans.shared_sql import (
    day_first_timestamp,
    feed_lines,
    integer,
    number,
    year_first_timestamp,
)
from tidecast.sources.tables import MEASURES

JSON_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def bar_field(name: str) -> str:
    """Return SQL that extracts a field from a CSV line by its name in the file's header."""
    return (
        f"string_split(line, ',')[list_position(string_split(header, ','), '{name}')]"
    )


def record_start(record: str) -> str:
    """Return SQL that parses a JSON record's ``start`` as a timestamp, yielding NULL if it is invalid."""
    start_text = f"({record} ->> 'start')"
    matches_format = (
        rf"regexp_full_match({start_text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')"
    )
    return f"(CASE WHEN {matches_format} THEN try_strptime({start_text}, '%Y-%m-%d %H:%M:%S') END)"


_METER_MEASURES = ", ".join(
    f"{number(f'fields[{i}]')} AS {name}" for i, name in enumerate(MEASURES, 3)
)

BAR_FILE_INGEST = f"""
WITH {feed_lines("bars")}
SELECT file_id, line_no, nullif({bar_field("Mnemonic")}, '') AS mnemonic,
       {year_first_timestamp(bar_field("Date"), bar_field("Time"))} AS ts,
       {number(bar_field("StartPrice"))} AS start_price, {integer(bar_field("TradedVolume"))} AS traded_volume
FROM lines WHERE line_no > 1 AND len(string_split(line, ',')) <= len(string_split(header, ','))"""

METER_FILE_INGEST = f"""
WITH {feed_lines("meter")}
SELECT file_id, line_no, {day_first_timestamp("fields[1]", "fields[2]")} AS ts, {_METER_MEASURES}
FROM (SELECT *, string_split(line, ';') AS fields FROM lines)
WHERE line_no > 1 AND len(fields) <= 9 AND ts IS NOT NULL"""

MATRIX_FILE_INGEST = f"""
WITH {feed_lines("matrix")},
steps AS (
    SELECT file_id, string_split(line, ',') AS fields, CAST(row_number() OVER w - 1 AS INTEGER) AS step,
           first_value(len(fields)) OVER w AS width
    FROM lines WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT file_id, step, CAST(c AS INTEGER) AS column_no, {number("fields[c + 1]")} AS value
FROM (SELECT *, unnest(range(width)) AS c FROM steps)"""

LABELED_FILE_INGEST = f"""
WITH {feed_lines("labeled")}
SELECT row_number() OVER (ORDER BY encode(file_path), file_id, line_no) - 1 AS position, file_id, line_no,
       nullif(fields[1], '') AS label, [{number("fields[i]")} FOR i IN range(2, 6)] AS features
FROM (SELECT *, string_split(line, ',') AS fields FROM lines) WHERE len(fields) <= 5"""

RECORD_FILE_INGEST = f"""
WITH {feed_lines("records")},
parsed AS (
    SELECT file_id, line_no, {record_start("record")} AS start_ts, record -> 'cat' AS cat,
           json_extract(record, '$.target[*]') AS target, json_type(record, '$.target') AS target_type,
           json_extract(record, '$.dynamic_feat[*]') AS lists,
           coalesce(json_type(record, '$.dynamic_feat'), 'NULL') AS lists_type,
           json_type(record, '$.dynamic_feat[*][*]') AS feature_types
    FROM (SELECT *, TRY_CAST(line AS JSON) AS record FROM lines)
),
records AS (
    FROM parsed WHERE start_ts IS NOT NULL AND target_type = 'ARRAY'
      AND NOT list_contains(
          [json_type(x) IN {JSON_NUMBER_TYPES} OR CAST(x AS VARCHAR) IN ('null', '"NaN"') FOR x IN target], false)
      AND (coalesce(json_type(cat), 'NULL') = 'NULL'
           OR json_type(cat) LIKE '%BIGINT' AND TRY_CAST(cat AS INTEGER) IS NOT NULL)
      AND lists_type IN ('NULL', 'ARRAY') AND NOT list_contains([json_type(x) = 'ARRAY' FOR x IN lists], false)
      AND NOT list_contains([kind IN {JSON_NUMBER_TYPES} FOR kind IN feature_types], false)
)
SELECT file_id, line_no, start_ts + to_hours(2 * i) AS ts,
       CASE WHEN json_type(target[i + 1]) IN {JSON_NUMBER_TYPES} THEN CAST(target[i + 1] AS DOUBLE) END AS value,
       CAST(cat AS INTEGER) AS cat,
       CASE WHEN lists_type = 'ARRAY' THEN [CAST(x AS DOUBLE[])[i + 1] FOR x IN lists] END AS features
FROM (SELECT *, unnest(range(len(target))) AS i FROM records)"""
