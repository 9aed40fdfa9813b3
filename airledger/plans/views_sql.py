"""DuckDB views over the landing tables, shared by the ``*_sql`` modules.

The SQL favours simplicity over performance so that it serves as an independent reference
for the Spark plans. Timestamps are timezone-naive and in UTC.
"""

import re

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})?"
_DATA_FILE_PATTERN = "records/csv[.]gz/locationid=(0|-?[1-9][0-9]*)/year=[0-9]{4}/month=(0[1-9]|1[0-2])/[^/._][^/]*"

POLLUTANTS_SQL = "('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')"

EUROPEAN_COUNTRIES_SQL = """(
    'AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI', 'FR', 'DE', 'GR', 'HU', 'IE', 'IT', 'LV', 'LT', 'LU',
    'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI', 'ES', 'SE', 'NO', 'CH', 'GB', 'IS', 'RS', 'BA', 'ME', 'MK', 'AL')"""

EXCEEDS_MAX_VALUE = """coalesce(
    (parameter = 'co' AND value > 10000)
    OR (coalesce(parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2'), true) AND value > 1000), false)"""

IS_VALID = f"(value >= 0 AND NOT {EXCEEDS_MAX_VALUE})"

VALUE_IN_MICROGRAMS = """value * CASE
    WHEN units IN ('µg/m³', 'μg/m³', 'ug/m3') THEN 1
    WHEN units = 'mg/m³' THEN 1000
    WHEN units IN ('ppb', 'ppm') THEN (CASE units WHEN 'ppm' THEN 1000 ELSE 1 END)
        * (CASE parameter WHEN 'no2' THEN 1.91 WHEN 'o3' THEN 2.00 WHEN 'so2' THEN 2.66 WHEN 'co' THEN 1.16 END)
    END"""

CALENDAR_COLUMNS = """
    hour(instant)::INT AS hour_of_day, (dayofweek(instant) + 1)::INT AS day_of_week,
    month(instant)::INT AS month_of_year, dayofweek(instant) IN (0, 6) AS is_weekend"""

CLEAN_COLUMNS = """
    location_id, sensors_id, location, datetime, lat, lon, parameter, units, value,
    hour_of_day, day_of_week, month_of_year, is_weekend"""

ENRICHED_COLUMNS = (
    f"country_code, {CLEAN_COLUMNS}, provider_name, is_monitor, country_name"
)

_STATION_JSON_SCHEMA = """{"results": [{
    "id": "BIGINT", "name": "VARCHAR", "country": {"id": "BIGINT", "code": "VARCHAR"},
    "provider": {"id": "BIGINT", "name": "VARCHAR"}, "isMonitor": "BOOLEAN",
    "coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"},
    "datetimeFirst": {"utc": "VARCHAR"}, "datetimeLast": {"utc": "VARCHAR"},
    "sensors": [{"id": "BIGINT", "parameter": {"name": "VARCHAR", "units": "VARCHAR"}}]}]}"""


def utc_offset_sql(text: str) -> str:
    """Return SQL that extracts the UTC offset in minutes from a valid timestamp string."""
    return f"""CASE WHEN length(trim({text})) = 25
        THEN try_cast(substr(trim({text}), 20, 3) AS INT) * 60
            + try_cast(substr(trim({text}), 20, 1) || substr(trim({text}), 24, 2) AS INT)
        ELSE 0 END"""


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a string into a UTC timestamp, or null if it is malformed."""
    return f"""CASE WHEN regexp_full_match(trim({text}), '{_TIMESTAMP_PATTERN}')
        THEN try_cast(substr(trim({text}), 1, 19) AS TIMESTAMP) - to_minutes({utc_offset_sql(text)}) END"""


def distance(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Return SQL for the great-circle (haversine) distance in km."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"""


def enrich_measurements_sql(measurements: str, stations: str) -> str:
    """Return a subquery that left joins measurements to stations and then to countries."""
    return f"""(
        SELECT m.*, s.country_code, s.provider_name, s.is_monitor, c.country_name
        FROM {measurements} m
        LEFT JOIN {stations} s ON s.location_id = m.location_id
        LEFT JOIN v_countries c ON c.country_code = s.country_code)"""


def _data_files_sql(table: str) -> str:
    return f"""
        SELECT * REPLACE (make_timestamp(epoch_us(last_modified)) AS last_modified),
            try_cast(substr(split_part(object_key, '/', 3), 12) AS BIGINT) AS src_location_id,
            try_cast(substr(split_part(object_key, '/', 4), 6) AS INT) AS src_year,
            try_cast(substr(split_part(object_key, '/', 5), 7) AS INT) AS src_month
        FROM {table} WHERE regexp_full_match(object_key, '{_DATA_FILE_PATTERN}') AND src_location_id IS NOT NULL"""


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _flatten_stations_sql(records: str) -> str:
    return f"""
        SELECT id AS location_id, name AS location_name, country.id AS country_id, country.code AS country_code,
            provider.id AS provider_id, provider.name AS provider_name, is_monitor,
            coordinates.latitude AS lat, coordinates.longitude AS lon,
            r.datetime_first.utc AS datetime_first, r.datetime_last.utc AS datetime_last
        FROM {records} r"""


def _explode_sensors_sql(records: str) -> str:
    return f"""
        SELECT s.id AS sensor_id, location_id, s.parameter.name AS param, s.parameter.units AS units
        FROM (SELECT id AS location_id, unnest(sensors) AS s FROM {records})"""


# Listed in dependency order: a view may only reference views defined above it.
VIEWS = {
    "v_countries": f"""
        SELECT id AS country_id, code AS country_code, name AS country_name FROM api_countries
        WHERE code IN {EUROPEAN_COUNTRIES_SQL}""",
    "v_stations": _flatten_stations_sql("api_stations"),
    "v_sensors": _explode_sensors_sql("api_stations"),
    "v_monitors": "SELECT DISTINCT location_id FROM v_stations WHERE is_monitor",
    "v_station_countries": "SELECT DISTINCT location_id, country_code FROM v_stations WHERE country_code IS NOT NULL",
    "v_station_providers": "SELECT DISTINCT location_id, provider_name FROM v_stations",
    "v_positions": """
        SELECT location_id, lat, lon, location_id IN (FROM v_monitors) AS is_monitor
        FROM v_stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY lat, lon) = 1""",
    "v_raw": f"""
        SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at), {parse_timestamp_sql("datetime")} AS instant
        FROM raw_readings""",
    "v_valid": f"SELECT * FROM v_raw WHERE {IS_VALID}",
    "v_clean": f"SELECT * REPLACE (instant AS datetime), {CALENDAR_COLUMNS} FROM v_valid",
    "v_monitor_rows": """
        SELECT * FROM v_clean WHERE src_month BETWEEN 1 AND 12 AND src_location_id IN (FROM v_monitors)""",
    "v_enriched": f"SELECT * FROM {enrich_measurements_sql('v_clean', 'v_stations')}",
    "v_pollutants": f"""
        SELECT *, date_trunc('hour', instant) AS hour_start, instant::DATE AS reading_date,
            date_trunc('month', instant)::DATE AS reading_month
        FROM v_valid WHERE parameter IN {POLLUTANTS_SQL} AND instant IS NOT NULL""",
    "v_sensor_readings": "SELECT * FROM v_pollutants WHERE sensors_id IS NOT NULL",
    "v_station_readings": "SELECT * FROM v_pollutants WHERE location_id IS NOT NULL",
    "v_concentrations": "SELECT * FROM v_station_readings WHERE units = 'µg/m³'",
    "v_hourly": """
        SELECT location_id, parameter, hour_start, reading_date, avg(value) AS value FROM v_concentrations
        GROUP BY ALL""",
    "v_complete_days": """
        SELECT location_id, parameter, reading_date, avg(value) AS day_mean
        FROM v_hourly GROUP BY ALL HAVING count(*) >= 18""",
    "v_files": _data_files_sql("archive_objects"),
    "v_late_files": _data_files_sql("late_files"),
    "v_late_texts": r"""
        SELECT object_key,
            list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: trim(l, E' \t\r') <> '') AS lines
        FROM late_files""",
    "v_late_lines": r"""
        SELECT object_key, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')) AS f
        FROM (SELECT object_key, unnest(lines[2:]) AS line FROM v_late_texts)""",
    "v_late_fields": f"""
        SELECT object_key, f, {_parse_integer_sql("f[1]")} AS location_id, {_parse_integer_sql("f[2]")} AS sensors_id,
            f[3] AS location, f[4] AS datetime, try_cast(f[5] AS DOUBLE) AS lat, try_cast(f[6] AS DOUBLE) AS lon,
            f[7] AS parameter, f[8] AS units, try_cast(f[9] AS DOUBLE) AS value, {parse_timestamp_sql("f[4]")} AS instant
        FROM v_late_lines""",
    "v_late_rows": """
        SELECT l.*, src_location_id, src_year, src_month, last_modified AS delivered_at
        FROM v_late_fields l JOIN v_late_files USING (object_key)""",
    "v_replies": f"""
        SELECT *, coalesce(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{{]'), false) AS good,
            from_json(CASE WHEN good THEN body END, '{_STATION_JSON_SCHEMA}').results AS results,
            coalesce(len(results), 0) AS n_records, n_records > 0 AND n_records >= page_size AS is_full
        FROM station_pages""",
    "v_european_pages": """
        WITH answers AS (
            SELECT * FROM v_replies WHERE good AND page >= 1 AND country_id IN (SELECT country_id FROM v_countries)
            QUALIFY row_number() OVER (PARTITION BY walk_id, page ORDER BY reply_id) = 1)
        SELECT * FROM answers a
        WHERE page - 1 = (
            SELECT count(*) FROM answers b WHERE b.walk_id = a.walk_id AND b.page < a.page AND b.is_full)""",
    "v_fetched_records": """
        SELECT walk_id, page, r.id, r.name, r.country, r.provider, r.isMonitor AS is_monitor, r.coordinates,
            r.datetimeFirst AS datetime_first, r.datetimeLast AS datetime_last, r.sensors
        FROM (SELECT walk_id, page, unnest(results) AS r FROM v_european_pages)""",
    "v_fetched_stations": _flatten_stations_sql("v_fetched_records"),
    "v_fetched_sensors": f"SELECT * FROM ({_explode_sensors_sql('v_fetched_records')}) WHERE param IN {POLLUTANTS_SQL}",
    "v_months": "SELECT range::INT AS src_month FROM range(1, 13)",
    "v_commits": """
        SELECT src_year, src_month, make_timestamp(epoch_us(max(logged_at))) AS committed_at
        FROM load_log WHERE state = 'committed' GROUP BY ALL""",
}


def with_views(query: str) -> str:
    """Return ``query`` as a single statement, with the views it depends on prepended as CTEs."""
    required_views = {}
    for name, view in reversed(VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *required_views.values()])):
            required_views[name] = view
    ctes = ",\n".join(
        f"{name} AS ({view})" for name, view in reversed(required_views.items())
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})" if required_views else query
