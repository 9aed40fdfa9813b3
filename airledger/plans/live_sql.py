"""DuckDB SQL equivalents of the ``live`` plans, giving their results after all landed readings are processed."""

from airledger.plans.views_sql import with_views

STREAM_INGEST_ARCHIVE = with_views("""
    SELECT src_location_id, src_year, src_month, count(*) AS n_rows, count(*) - count(instant) AS n_without_time,
        max(instant) AS last_time
    FROM v_valid WHERE src_location_id IN (FROM v_monitors) GROUP BY ALL""")

STREAM_ENRICH_READINGS = with_views("""
    SELECT location_id, sensors_id, datetime, parameter, units, value, country_code, provider_name, is_monitor,
        country_name
    FROM v_enriched""")

STREAM_DROP_REPEATS = with_views(
    """
    SELECT sensors_id, instant AS datetime, value, location_id, parameter
    FROM v_valid WHERE sensors_id IS NOT NULL AND instant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensors_id, instant, value ORDER BY location_id DESC NULLS LAST, parameter DESC NULLS LAST) = 1"""
)

STREAM_HOURLY_MEANS = with_views(
    """
    SELECT location_id, parameter, hour_start, count(*) AS n_readings, avg(value) AS mean_value, max(value) AS max_value
    FROM v_concentrations WHERE delivered_at <= instant + INTERVAL 72 HOUR GROUP BY ALL"""
)

STREAM_SLIDING_COUNTRY_MEANS = with_views("""
    SELECT country_code, parameter, hour_start - to_hours(hour(instant) % 6 + back) AS window_start,
        count(*) AS n_readings, avg(value) AS mean_value
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM v_concentrations)
    JOIN v_station_countries USING (location_id) GROUP BY ALL""")

STREAM_LATEST_PER_SENSOR = with_views(
    """
    SELECT sensors_id, instant AS datetime, value, delivered_at, count(*) OVER (PARTITION BY sensors_id) AS n_readings
    FROM v_sensor_readings
    QUALIFY row_number() OVER (PARTITION BY sensors_id ORDER BY instant DESC, delivered_at DESC, value DESC) = 1"""
)

STREAM_THRESHOLD_ALERTS = with_views(
    """
    WITH breaches AS (
        SELECT *, coalesce(instant - lag(instant) OVER (PARTITION BY location_id, parameter ORDER BY instant)
            > INTERVAL 2 HOUR, true) AS starts
        FROM v_concentrations
        WHERE value > CASE parameter WHEN 'pm10' THEN 100 WHEN 'no2' THEN 200 WHEN 'o3' THEN 180 END)
    SELECT location_id, parameter, min(instant) AS first_time, max(instant) AS last_time, count(*) AS n_breaches,
        max(value) AS peak_value
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY location_id, parameter ORDER BY instant) AS spell FROM breaches)
    GROUP BY location_id, parameter, spell HAVING max(instant) - min(instant) >= INTERVAL 2 HOUR"""
)

STREAM_PM_CONSISTENCY = with_views("""
    SELECT location_id, instant AS datetime,
        max(value) FILTER (parameter = 'pm25') AS pm25, max(value) FILTER (parameter = 'pm10') AS pm10
    FROM v_concentrations GROUP BY 1, 2 HAVING pm25 > pm10""")
