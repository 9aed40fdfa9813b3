"""DuckDB reference queries for the ``steps`` plans."""

from airledger.plans.views_sql import (
    CLEAN_COLUMNS,
    ENRICHED_COLUMNS,
    IS_VALID,
    POLLUTANTS_SQL,
    with_views,
)

_CSV_COLUMNS = (
    "location_id, sensors_id, location, datetime, lat, lon, parameter, units, value"
)
_MONITOR_YEAR_FILTER = "src_year = 2023 AND src_location_id IN (FROM v_monitors)"
_PARTITION_PATH_EXPR = "printf('records/csv.gz/locationid=%d/year=%04d/month=%02d/', src_location_id, src_year, src_month)"

LOCATIONS_PAGED_SOURCE = with_views(
    """
    SELECT walk_id, page, id AS location_id, name AS location_name FROM v_fetched_records"""
)

LOCATIONS_FLATTEN = with_views("SELECT * FROM v_stations")

SENSORS_EXPLODE = with_views("SELECT * FROM v_sensors")

POLLUTANT_ALLOWLIST = with_views(
    f"SELECT * FROM v_sensors WHERE param IN {POLLUTANTS_SQL}"
)

MONITOR_STATIONS = with_views("SELECT * FROM v_monitors")

DIMENSION_PARQUET_SINK = with_views(
    f"""
    SELECT 'countries' AS table_name, count(*) AS n_rows, count(DISTINCT country_id) AS n_ids FROM v_countries
    UNION ALL SELECT 'stations', count(*), count(DISTINCT location_id) FROM v_stations
    UNION ALL SELECT 'sensors', count(*), count(DISTINCT sensor_id) FROM v_sensors WHERE param IN {POLLUTANTS_SQL}"""
)

DIMENSION_PARQUET_SCAN = with_views("""
    SELECT location_id, country_code, provider_name, is_monitor, country_name
    FROM v_stations LEFT JOIN v_countries USING (country_code)""")

CAST_JOIN_KEY = with_views("""
    SELECT counts.location_id, n_rows, country_code, provider_name, is_monitor
    FROM (SELECT try_cast(location_id AS INT) AS location_id, count(*) AS n_rows FROM raw_readings GROUP BY 1) counts
    LEFT JOIN v_stations ON v_stations.location_id = counts.location_id""")

MONTH_FROM_PATH = with_views(
    "SELECT object_key, src_month FROM archive_objects LEFT JOIN v_files USING (object_key)"
)

STATION_MONTHS_DISTINCT = with_views(
    "SELECT DISTINCT src_location_id, src_year, src_month FROM v_files"
)

PARTITION_PATH = f"SELECT DISTINCT src_location_id, src_year, src_month, {_PARTITION_PATH_EXPR} AS folder FROM raw_readings"

PATHS_BY_MONTH = with_views(f"""
    SELECT src_month, count(DISTINCT folder) AS n_folders, min(folder) AS first_folder, max(folder) AS last_folder
    FROM v_months LEFT JOIN (SELECT src_month, {_PARTITION_PATH_EXPR} AS folder FROM v_files WHERE {_MONITOR_YEAR_FILTER}) USING (src_month)
    GROUP BY ALL""")

PENDING_MONTHS_ANTI_JOIN = with_views("""
    SELECT src_year, src_month, count(DISTINCT src_location_id) AS n_folders
    FROM v_files ANTI JOIN v_commits USING (src_year, src_month) WHERE src_location_id IN (FROM v_monitors)
    GROUP BY ALL""")

MONITOR_SEMI_JOIN = with_views(
    f"SELECT * EXCLUDE (delivered_at) FROM raw_readings WHERE {_MONITOR_YEAR_FILTER}"
)

DROP_NEGATIVE = f"SELECT {_CSV_COLUMNS} FROM raw_readings WHERE value >= 0"

DROP_OUTLIERS = f"SELECT {_CSV_COLUMNS} FROM raw_readings WHERE {IS_VALID}"

PARSE_TIMESTAMP = with_views(
    "SELECT datetime, count(*) AS n_rows, instant FROM v_raw GROUP BY ALL"
)

READINGS_BY_HOUR = with_views(
    "SELECT hour_of_day, count(*) AS n_readings FROM v_clean GROUP BY ALL"
)

READINGS_BY_WEEKDAY = with_views(
    "SELECT day_of_week, count(*) AS n_readings FROM v_clean GROUP BY ALL"
)

READINGS_BY_MONTH = with_views(
    "SELECT month_of_year, count(*) AS n_readings FROM v_clean GROUP BY ALL"
)

READINGS_BY_WEEKEND = with_views(
    "SELECT is_weekend, count(*) AS n_readings FROM v_clean GROUP BY ALL"
)

VALID_ROWS_BY_MONTH = with_views(
    """
    SELECT src_month, count(src_year) AS n_rows
    FROM v_months LEFT JOIN (FROM v_monitor_rows WHERE src_year = 2023) USING (src_month) GROUP BY ALL"""
)

VALID_ROWS_TOTAL = with_views(
    "SELECT count(*) AS n_rows FROM v_monitor_rows WHERE src_year = 2023"
)

MONTHLY_PARQUET_SINK = with_views(
    "SELECT src_year, src_month, count(*) AS n_rows FROM v_monitor_rows GROUP BY ALL"
)

MONTHLY_PARQUET_SCAN = with_views(
    f"""
    SELECT {CLEAN_COLUMNS}, src_year, src_month FROM v_monitor_rows WHERE src_year = 2023"""
)

INCREMENTAL_LOAD = with_views(
    f"""
    SELECT *, sum(n_rows) OVER ()::BIGINT AS run_total
    FROM (
        SELECT src_month, CASE WHEN count(src_year) > 0 THEN 'loaded' ELSE 'no_input' END AS action,
            count(*) FILTER ({IS_VALID}) AS n_rows
        FROM v_months LEFT JOIN (FROM raw_readings WHERE {_MONITOR_YEAR_FILTER}) USING (src_month) GROUP BY src_month)"""
)

JOIN_LOCATIONS = with_views("""
    SELECT location_id, sensors_id, datetime, value, country_code, provider_name, is_monitor
    FROM v_clean LEFT JOIN v_stations USING (location_id)""")

JOIN_COUNTRIES = with_views("""
    SELECT country_code, location_id, sensors_id, datetime, value, provider_name, is_monitor, country_name
    FROM v_enriched""")

ENRICH_READINGS = with_views(
    f"SELECT {ENRICHED_COLUMNS} FROM v_enriched WHERE {_MONITOR_YEAR_FILTER}"
)

ENRICHED_PARQUET_SINK = with_views(
    f"""
    SELECT src_month, count(*) AS n_rows FROM v_enriched WHERE {_MONITOR_YEAR_FILTER} GROUP BY ALL"""
)

TABLE_ROW_COUNTS = with_views(
    f"""
    SELECT 'countries' AS table_name, count(*) AS n_rows FROM v_countries
    UNION ALL SELECT 'stations', count(*) FROM v_stations
    UNION ALL SELECT 'sensors', count(*) FROM v_sensors WHERE param IN {POLLUTANTS_SQL}
    UNION ALL SELECT 'enriched', count(*) FROM v_enriched WHERE {_MONITOR_YEAR_FILTER}"""
)
