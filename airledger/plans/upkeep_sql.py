"""DuckDB reference queries for the ``upkeep`` plans, each computed as a full rebuild."""

from airledger.plans.views_sql import (
    IS_VALID,
    VALUE_IN_MICROGRAMS,
    POLLUTANTS_SQL,
    with_views,
)

_COLUMNS = "location_id, sensors_id, parameter, units, value, instant, delivered_at"

_DELIVERED_READINGS = f"""
    SELECT * FROM (
        SELECT {_COLUMNS}, false AS late FROM v_raw UNION ALL SELECT {_COLUMNS}, true FROM v_late_rows)
    WHERE {IS_VALID} AND parameter IN {POLLUTANTS_SQL}
        AND location_id IS NOT NULL AND sensors_id IS NOT NULL AND instant IS NOT NULL"""

_PARTITION_BY_READING_KEY = "PARTITION BY location_id, sensors_id, parameter, instant"

BUILD_VALIDATED_HOURLY = with_views(f"""
    WITH winners AS (
        SELECT *, date_trunc('hour', instant) AS hour_start, count(*) OVER ({_PARTITION_BY_READING_KEY}) - 1 AS n_lost
        FROM (SELECT *, {VALUE_IN_MICROGRAMS} AS ugm3 FROM ({_DELIVERED_READINGS})) WHERE ugm3 IS NOT NULL
        QUALIFY row_number() OVER ({_PARTITION_BY_READING_KEY} ORDER BY delivered_at DESC, ugm3 DESC) = 1),
    hours AS (
        SELECT location_id, sensors_id, parameter, hour_start, avg(ugm3) AS mean, count(*) AS n, sum(n_lost) AS n_lost,
            CASE WHEN min(ugm3) = max(ugm3) THEN min(ugm3) END AS flat
        FROM winners GROUP BY ALL),
    runs AS (
        SELECT *, hour_start - to_hours(row_number() OVER (
            PARTITION BY location_id, sensors_id, parameter, flat ORDER BY hour_start)) AS run
        FROM hours),
    marked AS (
        SELECT *, count(flat) OVER (PARTITION BY location_id, sensors_id, parameter, flat, run) >= 6 AS stuck FROM runs)
    SELECT location_id, parameter, hour_start, avg(mean) FILTER (NOT stuck) AS mean_ugm3,
        sum(if(stuck, 0, n))::BIGINT AS n_used, sum(if(stuck, n, 0))::BIGINT AS n_stuck,
        sum(n_lost)::BIGINT AS n_superseded
    FROM marked GROUP BY ALL""")

REFRESH_DAILY_AFTER_LATE_FILES = with_views(f"""
    WITH used AS (SELECT *, instant::DATE AS reading_date FROM ({_DELIVERED_READINGS}) WHERE units = 'µg/m³'),
    ranked AS (
        SELECT *, row_number() OVER ({_PARTITION_BY_READING_KEY} ORDER BY delivered_at DESC, value DESC) = 1 AS wins,
            NOT late AND row_number() OVER ({_PARTITION_BY_READING_KEY}, late ORDER BY delivered_at DESC, value DESC) = 1 AS won_before
        FROM used)
    SELECT location_id, parameter, reading_date, count(*) FILTER (wins) AS n_readings,
        avg(value) FILTER (wins) AS mean_value, max(value) FILTER (wins) AS max_value,
        avg(value) FILTER (won_before) AS previous_mean, count(*) FILTER (late) AS n_late_rows
    FROM ranked GROUP BY ALL""")

# ``n_files`` is a lower bound, which is exact when a month fits in one file.
COMPACT_MEASUREMENTS = with_views("""
    SELECT src_year, src_month, count(DISTINCT delivered_at::DATE) AS n_appends, count(*) AS n_rows,
        count(DISTINCT location_id) AS n_stations, min(instant) AS first_time, max(instant) AS last_time,
        ceil(count(*) / 1000000)::BIGINT AS n_files
    FROM v_valid GROUP BY ALL""")

DOWNSAMPLE_OLD_READINGS = with_views("""
    SELECT sensors_id, parameter, units, reading_month, tier,
        CASE tier WHEN 'daily' THEN count(DISTINCT reading_date) WHEN 'hourly' THEN count(DISTINCT hour_start)
            ELSE count(*) END AS n_stored,
        count(*) AS n_readings, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM (
        SELECT *, CASE WHEN instant < '2023-06-01' THEN 'daily' WHEN instant < '2023-12-01' THEN 'hourly'
            ELSE 'raw' END AS tier
        FROM v_sensor_readings)
    GROUP BY sensors_id, parameter, units, reading_month, tier""")

REPRODUCE_PAST_REPORTS = with_views("""
    SELECT entry_id, location_id, parameter, count(earlier) AS n_then, avg(earlier) AS mean_then,
        count(*) AS n_now, avg(latest) AS mean_now, count(*) FILTER (earlier <> latest) AS n_revised
    FROM (
        SELECT entry_id, location_id, sensors_id, parameter, instant,
            last(value ORDER BY delivered_at, value) FILTER (epoch_us(delivered_at) <= epoch_us(logged_at)) AS earlier,
            last(value ORDER BY delivered_at, value) AS latest
        FROM v_concentrations JOIN load_log l ON l.src_year = year(instant) AND l.src_month = month(instant)
        WHERE sensors_id IS NOT NULL AND state = 'committed' GROUP BY ALL)
    GROUP BY ALL""")
