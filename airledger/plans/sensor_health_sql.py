"""DuckDB SQL equivalents of the ``sensor_health`` plans."""

from airledger.plans.views_sql import with_views

SENSOR_COMPLETENESS = with_views("""
    SELECT sensors_id, reading_month, sum(hours)::BIGINT AS n_hours,
        sum(hours) / (24 * day(last_day(reading_month))) AS capture, count(*) FILTER (hours >= 18) AS n_full_days
    FROM (
        SELECT sensors_id, reading_month, reading_date, count(DISTINCT hour_start) AS hours
        FROM v_sensor_readings GROUP BY ALL)
    GROUP BY sensors_id, reading_month""")

SENSOR_OUTAGES = with_views("""
    SELECT *, date_diff('second', last_seen, back_at) AS gap_seconds
    FROM (
        SELECT sensors_id, lag(instant) OVER (PARTITION BY sensors_id ORDER BY instant) AS last_seen, instant AS back_at
        FROM v_sensor_readings)
    WHERE back_at - last_seen >= INTERVAL 3 HOUR""")

STUCK_SENSOR_RUNS = with_views("""
    WITH flat AS (
        SELECT sensors_id, hour_start, min(value) AS value
        FROM v_sensor_readings GROUP BY ALL HAVING count(DISTINCT value) = 1),
    marked AS (
        SELECT *,
            coalesce(lag(value) OVER w <> value OR lag(hour_start) OVER w <> hour_start - INTERVAL 1 HOUR, true)
                AS starts
        FROM flat WINDOW w AS (PARTITION BY sensors_id ORDER BY hour_start))
    SELECT sensors_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
        min(value) AS value
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY sensors_id ORDER BY hour_start) AS run FROM marked)
    GROUP BY sensors_id, run HAVING count(*) >= 6""")

ROBUST_SPIKES = with_views(
    """
    WITH centred AS (
        SELECT *, median(value) OVER g AS median_value, count(*) OVER g AS n
        FROM v_sensor_readings WINDOW g AS (PARTITION BY sensors_id, parameter, units, reading_month))
    SELECT sensors_id, parameter, units, instant AS datetime, value, median_value,
        median(abs(value - median_value)) OVER (PARTITION BY sensors_id, parameter, units, reading_month) AS mad
    FROM centred WHERE n >= 24 QUALIFY mad > 1e-9 AND value - median_value > 10 * mad + 1e-9"""
)

SIGMA_CLIPPED_BASELINES = with_views("""
    WITH RECURSIVE kept AS (
        SELECT 0 AS pass, sensors_id, parameter, count(*) AS n_readings, list(value) AS vs
        FROM v_sensor_readings WHERE units = 'µg/m³' GROUP BY ALL
        UNION ALL
        SELECT pass + 1, sensors_id, parameter, n_readings,
            list_filter(vs, lambda v: abs(v - mean) <= 3 * deviation + 1e-9)
        FROM (SELECT *, list_avg(vs) AS mean, list_stddev_pop(vs) AS deviation FROM kept WHERE pass < 10))
    SELECT sensors_id, parameter, n_readings, len(vs) AS n_kept, list_avg(vs) AS baseline, list_max(vs) AS highest_kept
    FROM kept WHERE pass = 10""")

SENSOR_UNIT_CHANGES = with_views("""
    SELECT *, count(*) OVER (PARTITION BY sensors_id) AS n_labels
    FROM (
        SELECT sensors_id, parameter, units, min(instant) AS first_time, max(instant) AS last_time,
            count(*) AS n_readings, avg(value) AS mean_value
        FROM v_sensor_readings GROUP BY ALL)
    QUALIFY n_labels > 1""")
