"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is exposed as a view with the same name."""


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def number(text: str) -> str:
    """Return SQL that parses decimal or scientific notation as a double, or NULL if invalid or non-finite."""
    is_numeric = (
        rf"regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    )
    return f"(CASE WHEN {is_numeric} THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END)"


def integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, or NULL if invalid."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END)"


def share(count: str, fraction: float) -> str:
    """Return SQL that computes ``floor(count * fraction)`` in double precision."""
    return f"CAST(floor({count} * CAST({fraction} AS DOUBLE)) AS BIGINT)"


def year_first_timestamp(date: str, time: str) -> str:
    """Return SQL that parses ``yyyy-MM-dd`` and ``HH:mm`` or ``HH:mm:ss`` as a timestamp, or NULL if invalid."""
    return rf"""(CASE WHEN regexp_full_match({date}, '\d{{4}}-\d\d-\d\d') AND {date} NOT LIKE '0000%'
                 AND regexp_full_match({time}, '\d\d:\d\d(:\d\d)?')
            THEN try_strptime({date} || ' ' || {time}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END)"""


def day_first_timestamp(date: str, time: str) -> str:
    """Return SQL that parses ``d/M/yyyy`` and ``HH:mm:ss`` as a timestamp, or NULL if invalid."""
    return rf"""(CASE WHEN regexp_full_match({date}, '\d\d?/\d\d?/\d{{4}}') AND {date} NOT LIKE '%0000'
                 AND regexp_full_match({time}, '\d\d:\d\d:\d\d')
            THEN try_strptime({date} || ' ' || {time}, '%d/%m/%Y %H:%M:%S') END)"""


def feed_lines(feed: str) -> str:
    """Return CTEs defining ``lines``: the non-empty lines of a feed, with each file's first line as ``header``."""
    return rf"""
files AS (
    SELECT file_id, file_path, regexp_split_to_array(content, '\r?\n') AS all_lines
    FROM landed_files WHERE feed = '{feed}'
),
lines AS (
    SELECT * FROM (
        SELECT file_id, file_path, all_lines[1] AS header, unnest(all_lines) AS line,
               CAST(generate_subscripts(all_lines, 1) AS INTEGER) AS line_no
        FROM files
    ) WHERE line <> ''
)"""


CLASS_NAMES = r"""
names AS (
    SELECT dataset, class_no,
           coalesce(array_to_string(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')[2:], ' '), '') AS class_name
    FROM class_labels
)"""
