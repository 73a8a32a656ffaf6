"""Common table expressions and aggregates shared by the queries' SQL statements."""

from collections.abc import Iterable, Sequence

from airshed.schema import (
    AIR_MEASURES,
    COORDINATES,
    DATASET_MEASURES,
    KEY,
    MEASURES,
    RESPONSE_FIELDS,
    WEATHER_MEASURES,
)


def format_sql_list(items: Iterable[str], template: str = "{0}") -> str:
    """Format each item with `template` and join the results with commas."""
    return ", ".join(template.format(item) for item in items)


def build_unpivot_sql(columns: Sequence[str]) -> str:
    """Build SELECT expressions that unpivot `columns` into `column_name` and `value` rows."""
    return f"unnest({list(columns)}) AS column_name, unnest([{format_sql_list(columns)}]) AS value"


KEY_SQL = format_sql_list(KEY)
SITE_SQL = "city, latitude, longitude"
NUMERIC_COLUMNS = (*COORDINATES, *MEASURES)

_NAN_AS_NULL = "if(isnan({0}), NULL, {0}) AS {0}"
_AS_UTC = "make_timestamp(epoch_us({0})) AS {0}"
_UTC_TIMESTAMPS_SQL = format_sql_list(["timestamp_utc", "fetched_at"], _AS_UTC)

ARCHIVE_SQL = f"""
archive AS (
    SELECT * REPLACE ({_AS_UTC.format("timestamp_utc")}, {format_sql_list(MEASURES, _NAN_AS_NULL)})
    FROM observations
)"""

READINGS_SQL = f"""
air AS (SELECT * REPLACE ({_UTC_TIMESTAMPS_SQL}, {format_sql_list(AIR_MEASURES, _NAN_AS_NULL)}) FROM air_readings),
weather AS (
    SELECT * REPLACE ({_UTC_TIMESTAMPS_SQL}, {format_sql_list(WEATHER_MEASURES, _NAN_AS_NULL)}) FROM weather_readings
),
newest_air AS (SELECT DISTINCT ON ({KEY_SQL}) * FROM air ORDER BY fetched_at DESC),
newest_weather AS (SELECT DISTINCT ON ({KEY_SQL}) * FROM weather ORDER BY fetched_at DESC)"""

CHRONOLOGICAL_SPLIT_SQL = f"""{ARCHIVE_SQL},
timeline AS (
    SELECT *,
           row_number() OVER (ORDER BY timestamp_utc, city, row_id) - 1 AS position,
           count(*) OVER () * 4 // 5 AS n_train
    FROM archive
),
split_rows AS (SELECT * EXCLUDE (n_train), position < n_train AS is_train FROM timeline)"""

# Expects columns `x` and `y`. Adding 0 times the other column propagates its nulls,
# which excludes incomplete pairs.
PEARSON_SQL = """count(x + y) AS n_pairs,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x)
         THEN corr(x, y) END AS r"""

# Expects a `value` column.
SUMMARY_STATISTICS_SQL = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value"""

# Expects an `hours` table.
DAILY_MEANS_SQL = """
SELECT city, obs_date, avg(us_aqi) AS mean_us_aqi, count(us_aqi) AS n_obs
FROM (
    SELECT city, unnest(generate_series(
        min(timestamp_utc::DATE), max(timestamp_utc::DATE), INTERVAL 1 DAY
    ))::DATE AS obs_date
    FROM hours GROUP BY city
)
LEFT JOIN (SELECT city, timestamp_utc::DATE AS obs_date, us_aqi FROM hours) USING (city, obs_date)
GROUP BY ALL"""

_RESPONSE_FIELDS_SQL = format_sql_list(
    str((feed, column, json_field))
    for feed, fields in RESPONSE_FIELDS.items()
    for column, json_field in ({"time": "time"} | fields).items()
)

DECODED_RESPONSES_SQL = rf"""
members(feed, column_name, member) AS (VALUES {_RESPONSE_FIELDS_SQL}),
bodies AS (
    SELECT * REPLACE ({_AS_UTC.format("fetched_at")}),
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.hourly') AS hourly
    FROM api_responses LEFT JOIN locations USING (location_id)
    WHERE feed IN ('air', 'weather')
),
arrays AS (
    SELECT response_id, column_name, json_extract(hourly, '$.' || member) AS items
    FROM bodies JOIN members USING (feed)
),
elements AS (
    SELECT *, json_type(element) AS kind, try_cast(element ->> '$' AS DOUBLE) AS number,
           CASE WHEN regexp_full_match(element ->> '$', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                THEN try_strptime(element ->> '$', '%Y-%m-%dT%H:%M') END AS instant
    FROM (
        SELECT response_id, column_name,
               unnest(range(json_array_length(items)::BIGINT))::INT AS position,
               unnest(json_extract(items, '$[*]')) AS element
        FROM arrays
    )
),
judged AS (
    SELECT *, CASE
        WHEN city IS NULL THEN 'unknown_location'
        WHEN json_type(hourly) IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
        WHEN response_id IN (
            SELECT response_id FROM arrays WHERE json_type(items) IS DISTINCT FROM 'ARRAY'
        ) THEN 'missing_array'
        WHEN response_id IN (
            SELECT response_id FROM arrays GROUP BY ALL
            HAVING count(DISTINCT json_array_length(items)) > 1
        ) THEN 'unequal_lengths'
        WHEN response_id IN (
            SELECT response_id FROM elements WHERE column_name = 'time' AND instant IS NULL
        ) THEN 'bad_time'
        WHEN response_id IN (
            SELECT response_id FROM elements
            WHERE column_name <> 'time' AND kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        ) THEN 'bad_value'
        ELSE 'usable' END AS verdict
    FROM bodies
),
decoded AS (
    SELECT response_id, position, feed, max(instant) AS timestamp_utc, {SITE_SQL},
           {format_sql_list(MEASURES, "max(number) FILTER (column_name = '{0}') AS {0}")}, fetched_at
    FROM judged JOIN elements USING (response_id)
    WHERE verdict = 'usable'
    GROUP BY ALL
)"""

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",][^,]*|),'
_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d[+-]\d\d:\d\d"
_HEADERS_SQL = format_sql_list(
    str((dataset, len(KEY + measures), ",".join(KEY + measures)))
    for dataset, measures in DATASET_MEASURES.items()
)
_TYPED_LINES_SQL = format_sql_list(
    f"""{dataset}_lines(file_name, {format_sql_list(KEY + measures)}) AS (
        SELECT file_name, instant, fields[2],
               {format_sql_list(map(str, range(1, len(measures) + 3)), "numbers[{0}]")}
        FROM judged_lines WHERE dataset = '{dataset}' AND verdict = 'good'
    )""" for dataset, measures in DATASET_MEASURES.items()
)

PARSED_LINES_SQL = f"""
datasets(dataset, n_columns, header) AS (VALUES {_HEADERS_SQL}),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN})*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)
    ] END AS fields
    FROM csv_lines
),
converted_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '{_TIME_PATTERN}')
                THEN make_timestamp(epoch_us(try_cast(fields[1] AS TIMESTAMPTZ))) END AS instant,
           [CASE WHEN regexp_full_match(field, '{DECIMAL_PATTERN}')
                      AND isfinite(try_cast(field AS DOUBLE))
                 THEN try_cast(field AS DOUBLE) END FOR field IN fields[3:]] AS numbers,
           len([field FOR field IN fields[5:] IF field IN ('', 'NaN')]) AS n_blank
    FROM split_lines JOIN datasets USING (dataset)
),
judged_lines AS (
    SELECT *, CASE
        WHEN line_text IN ('', header) THEN 'skipped'
        WHEN len(fields) = n_columns AND instant IS NOT NULL AND fields[2] <> ''
             AND list_count(numbers) + n_blank = n_columns - 2 THEN 'good'
        ELSE 'bad' END AS verdict
    FROM converted_lines
),
{_TYPED_LINES_SQL}"""
