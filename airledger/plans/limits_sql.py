"""DuckDB SQL equivalents of the ``limits`` plans."""

from airledger.plans.views_sql import with_views

PM10_EXCEEDANCE_DAYS = with_views("""
    SELECT location_id, year(reading_date)::INT AS reading_year, count(*) AS n_days,
        count(*) FILTER (round(day_mean, 6) > 50) AS n_exceedances, max(day_mean) AS worst_day_mean,
        n_exceedances > 35 AS over_allowance
    FROM v_complete_days WHERE parameter = 'pm10' GROUP BY 1, 2""")

OZONE_DAILY_MAX_8H = with_views("""
    SELECT location_id, reading_date, count(*) AS n_windows, max(mean) AS max_8h_mean,
        round(max(mean), 6) > 120 AS exceeds
    FROM (
        SELECT *, avg(value) OVER w AS mean, count(*) OVER w AS n FROM v_hourly WHERE parameter = 'o3'
        WINDOW w AS (PARTITION BY location_id ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING))
    WHERE n >= 6 GROUP BY 1, 2""")

POLLUTION_EPISODES = with_views("""
    SELECT location_id, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS n_days,
        max(day_mean) AS peak_mean
    FROM (
        SELECT *, reading_date - row_number() OVER (PARTITION BY location_id ORDER BY reading_date)::INT AS episode
        FROM v_complete_days WHERE parameter = 'pm25' AND round(day_mean, 6) > 25)
    GROUP BY location_id, episode HAVING count(*) >= 2""")

DAILY_AIR_QUALITY_INDEX = with_views("""
    WITH bounds(parameter, steps) AS (VALUES
        ('pm25', [10, 20, 25, 50, 75]), ('pm10', [20, 40, 50, 100, 150]), ('no2', [40, 90, 120, 230, 340]),
        ('o3', [50, 100, 130, 240, 380]), ('so2', [100, 200, 350, 500, 750]))
    SELECT location_id, reading_date, max(hour_level)::INT AS level,
        first(parameter ORDER BY hour_level DESC, parameter) AS driver, count(DISTINCT parameter) AS n_pollutants
    FROM (
        SELECT *, 1 + len(list_filter(steps, lambda step: round(value, 6) > step)) AS hour_level
        FROM v_hourly JOIN bounds USING (parameter))
    GROUP BY ALL""")

ANNUAL_LIMIT_COMPLIANCE = with_views("""
    SELECT *, n_hours / date_diff('hour', make_date(reading_year, 1, 1), make_date(reading_year + 1, 1, 1)) AS capture,
        CASE WHEN capture < 0.9 THEN 'too_few_hours'
            WHEN round(annual_mean, 6) > (CASE parameter WHEN 'pm25' THEN 25 ELSE 40 END) THEN 'above'
            ELSE 'within' END AS verdict
    FROM (
        SELECT location_id, parameter, year(reading_date)::INT AS reading_year, count(*) AS n_hours,
            avg(value) AS annual_mean
        FROM v_hourly WHERE parameter IN ('pm25', 'pm10', 'no2') GROUP BY ALL)""")

HOURLY_LIMIT_EXCEEDANCES = with_views("""
    SELECT location_id, parameter, year(reading_date)::INT AS reading_year, count(*) AS n_hours,
        count(*) FILTER (round(value, 6) > CASE parameter WHEN 'no2' THEN 200 ELSE 350 END) AS n_exceedances,
        max(value) AS worst_hour_mean, n_exceedances > CASE parameter WHEN 'no2' THEN 18 ELSE 24 END AS over_allowance
    FROM v_hourly WHERE parameter IN ('no2', 'so2') GROUP BY 1, 2, 3""")

OZONE_AOT40 = with_views("""
    SELECT location_id, year(reading_date)::INT AS reading_year, count(*) / (92 * 12) AS capture,
        coalesce(sum(value - 80) FILTER (value > 80), 0) AS measured, measured / capture AS aot40,
        round(aot40, 6) > 18000 AS exceeds
    FROM v_hourly
    WHERE parameter = 'o3' AND month(reading_date) BETWEEN 5 AND 7 AND hour(hour_start + INTERVAL 1 HOUR) BETWEEN 8
        AND 19
    GROUP BY 1, 2""")
