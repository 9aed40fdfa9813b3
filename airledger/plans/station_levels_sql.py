"""DuckDB reference queries for the ``station_levels`` plans."""

from airledger.plans.views_sql import with_views

DAILY_STATION_STATS = with_views("""
    SELECT location_id, parameter, units, reading_date, count(*) AS n_readings, count(DISTINCT hour_start) AS n_hours,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, median(value) AS median_value
    FROM v_station_readings GROUP BY ALL""")

HOURLY_POLLUTANT_MATRIX = with_views("""
    SELECT location_id, hour_start,
        avg(value) FILTER (parameter = 'pm25') AS pm25, avg(value) FILTER (parameter = 'pm10') AS pm10,
        avg(value) FILTER (parameter = 'no2') AS no2, avg(value) FILTER (parameter = 'o3') AS o3,
        avg(value) FILTER (parameter = 'so2') AS so2, avg(value) FILTER (parameter = 'co') AS co, count(*) AS n_readings
    FROM v_concentrations GROUP BY ALL""")

FILL_SHORT_GAPS = with_views("""
    SELECT location_id, parameter, hour_start, value, false AS filled FROM v_hourly
    UNION ALL
    SELECT location_id, parameter, hour_start + to_hours(step), value + (next_value - value) * step / span, true
    FROM (
        SELECT *, unnest(range(1, span)) AS step
        FROM (
            SELECT *, lead(value) OVER w AS next_value, date_diff('hour', hour_start, lead(hour_start) OVER w) AS span
            FROM v_hourly WINDOW w AS (PARTITION BY location_id, parameter ORDER BY hour_start))
        WHERE span BETWEEN 2 AND 4)""")

WEEKEND_EFFECT = with_views("""
    SELECT *, weekend_mean / nullif(weekday_mean, 0) AS ratio
    FROM (
        SELECT location_id, parameter, count(*) FILTER (isodow(instant) < 6) AS n_weekday,
            count(*) FILTER (isodow(instant) >= 6) AS n_weekend,
            avg(value) FILTER (isodow(instant) < 6) AS weekday_mean,
            avg(value) FILTER (isodow(instant) >= 6) AS weekend_mean
        FROM v_concentrations GROUP BY ALL)""")

POLLUTANT_CORRELATIONS = with_views("""
    SELECT location_id, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS n_hours,
        CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
    FROM v_hourly a JOIN v_hourly b USING (location_id, hour_start)
    WHERE a.parameter < b.parameter GROUP BY ALL HAVING count(*) >= 24""")

ATTACH_TEMPERATURE = with_views(
    """
    WITH temperatures AS (
        SELECT location_id, instant, max(value) AS value FROM v_raw
        WHERE parameter = 'temperature' AND units = 'c' AND value BETWEEN -60 AND 60 AND instant IS NOT NULL
        GROUP BY ALL)
    SELECT r.location_id, sensors_id, r.instant AS datetime, parameter, r.value,
        CASE WHEN r.instant - t.instant <= INTERVAL 3 HOUR THEN t.instant END AS temperature_time,
        CASE WHEN r.instant - t.instant <= INTERVAL 3 HOUR THEN t.value END AS temperature
    FROM v_station_readings r
    ASOF LEFT JOIN temperatures t ON r.location_id = t.location_id AND r.instant >= t.instant"""
)

STATION_TRENDS = with_views("""
    WITH changes AS (
        SELECT location_id, parameter, a.reading_date AS earlier, b.reading_date - a.reading_date AS days_apart,
            if(abs(b.day_mean - a.day_mean) <= 1e-9, 0, b.day_mean - a.day_mean) AS change
        FROM v_complete_days a JOIN v_complete_days b USING (location_id, parameter)
        WHERE a.reading_date < b.reading_date)
    SELECT location_id, parameter, count(DISTINCT earlier) + 1 AS n_days,
        365.25 * median(change / days_apart) AS slope_per_year, sum(sign(change))::BIGINT AS kendall_s,
        avg(sign(change)) AS tau
    FROM changes GROUP BY location_id, parameter HAVING n_days >= 3""")
