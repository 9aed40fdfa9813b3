"""DuckDB SQL equivalents of the ``network_levels`` plans."""

from airledger.plans.views_sql import POLLUTANTS_SQL, with_views

COUNTRY_MONTHLY_TREND = with_views("""
    WITH months AS (
        SELECT country_code, parameter, reading_month, count(*) AS n_stations, avg(value) AS mean_value
        FROM (SELECT location_id, parameter, reading_month, avg(value) AS value FROM v_concentrations GROUP BY ALL)
        JOIN v_station_countries USING (location_id) GROUP BY ALL)
    SELECT m.*, p.mean_value AS prev_month_mean, y.mean_value AS prev_year_mean
    FROM months m
    LEFT JOIN months p ON p.country_code = m.country_code AND p.parameter = m.parameter
        AND p.reading_month = m.reading_month - INTERVAL 1 MONTH
    LEFT JOIN months y ON y.country_code = m.country_code AND y.parameter = m.parameter
        AND y.reading_month = m.reading_month - INTERVAL 1 YEAR""")

DIURNAL_PROFILE = with_views("""
    SELECT country_code, parameter, (dayofweek(instant) + 1)::INT AS day_of_week, hour(instant)::INT AS hour_of_day,
        count(*) AS n_readings, count(DISTINCT location_id) AS n_stations, avg(value) AS mean_value
    FROM v_concentrations JOIN v_station_countries USING (location_id) GROUP BY ALL""")

COUNTRY_PROVIDER_ROLLUP = with_views(f"""
    SELECT parameter, units, ['provider', 'country', NULL, 'all'][grouping(country_code, provider_name) + 1] AS level,
        country_code, provider_name, count(*) AS n_rows, count(DISTINCT location_id) AS n_stations,
        avg(value) AS mean_value, max(value) AS max_value
    FROM v_enriched WHERE src_year = 2023 AND parameter IN {POLLUTANTS_SQL}
    GROUP BY parameter, units, ROLLUP (country_code, provider_name)""")

MOST_POLLUTED_STATIONS = with_views("""
    SELECT country_code, parameter,
        row_number() OVER (
            PARTITION BY country_code, parameter ORDER BY round(mean_value, 6) DESC, location_id)::INT AS place,
        location_id, n_hours, mean_value
    FROM (
        SELECT location_id, parameter, count(*) AS n_hours, avg(value) AS mean_value
        FROM v_hourly WHERE year(hour_start) = 2023 GROUP BY ALL HAVING count(*) >= 24)
    JOIN v_station_countries USING (location_id) QUALIFY place <= 10""")

STATION_ADJUSTED_LEVELS = with_views("""
    WITH RECURSIVE days AS (
        SELECT parameter, location_id, reading_date, avg(value) AS y FROM v_concentrations GROUP BY ALL),
    fit AS (
        SELECT 1 AS pass, *, avg(y) OVER (PARTITION BY parameter, reading_date) AS level FROM days
        UNION ALL
        SELECT pass + 1, parameter, location_id, reading_date, y,
            avg(y - shift) OVER (PARTITION BY parameter, reading_date)
        FROM (SELECT *, avg(y - level) OVER (PARTITION BY parameter, location_id) AS shift FROM fit WHERE pass < 20))
    SELECT parameter, reading_date, count(*) AS n_stations, avg(y) AS raw_mean, min(level) AS adjusted_level
    FROM fit WHERE pass = 20 GROUP BY ALL""")
