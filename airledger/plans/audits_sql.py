"""DuckDB SQL reference queries for the ``audits`` plans."""

from airledger.plans.views_sql import (
    IS_VALID,
    POLLUTANTS_SQL,
    EXCEEDS_MAX_VALUE,
    with_views,
)

STATION_FETCH_AUDIT = with_views("""
    WITH answers AS (
        SELECT * FROM v_replies WHERE good AND page >= 1
        QUALIFY row_number() OVER (PARTITION BY walk_id, page ORDER BY reply_id) = 1),
    taken AS (
        SELECT walk_id, count(*) AS n_pages, sum(n_records) AS n_records, bool_or(NOT is_full) AS complete
        FROM answers a
        WHERE page - 1 = (SELECT count(*) FROM answers b WHERE b.walk_id = a.walk_id AND b.page < a.page AND b.is_full)
        GROUP BY ALL)
    SELECT walk_id,
        CASE WHEN bool_or(complete) THEN 'complete'
            WHEN bool_or(page = coalesce(n_pages, 0) + 1) THEN 'failed' ELSE 'missing' END AS ending,
        coalesce(max(n_pages), 0) AS n_pages, coalesce(max(taken.n_records), 0)::BIGINT AS n_records,
        count(*) AS n_replies, count(*) FILTER (NOT good) AS n_failed
    FROM v_replies LEFT JOIN taken USING (walk_id) GROUP BY walk_id""")

NETWORK_COVERAGE = f"""
    SELECT country.code AS country_code, s.parameter.name AS parameter, count(DISTINCT id) AS n_stations,
        count(DISTINCT id) FILTER (is_monitor) AS n_monitors, count(DISTINCT s.id) AS n_sensors
    FROM (SELECT *, unnest(sensors) AS s FROM api_stations) WHERE s.parameter.name IN {POLLUTANTS_SQL} GROUP BY 1, 2"""

CLEANING_LOSS_BY_PROVIDER = with_views(f"""
    SELECT provider_name, parameter, count(*) AS n_raw, count(*) FILTER (value IS NULL) AS n_null,
        count(*) FILTER (value < 0) AS n_negative, count(*) FILTER ({EXCEEDS_MAX_VALUE}) AS n_above,
        count(*) FILTER ({IS_VALID}) AS n_kept, count(*) FILTER ({IS_VALID} AND instant IS NULL) AS n_kept_without_time
    FROM v_raw LEFT JOIN v_station_providers USING (location_id) GROUP BY ALL""")

REVISIONS_BY_PROVIDER = with_views("""
    SELECT provider_name, count(*) AS n_readings, count(*) FILTER (copies > 1) AS n_repeated,
        count(*) FILTER (versions > 1) AS n_revised
    FROM (
        SELECT location_id, count(*) AS copies, count(DISTINCT value) AS versions
        FROM v_valid WHERE sensors_id IS NOT NULL AND instant IS NOT NULL GROUP BY location_id, sensors_id, instant)
    LEFT JOIN v_station_providers USING (location_id) GROUP BY ALL""")

READING_REFERENCE_AUDIT = with_views("""
    SELECT src_location_id, count(*) AS n_rows,
        count(*) FILTER (location_id IS DISTINCT FROM src_location_id) AS n_misfiled,
        count(*) FILTER (NOT station_known) AS n_unknown_station,
        count(*) FILTER (station_known AND NOT sensor_known) AS n_unknown_sensor,
        count(*) FILTER (sensor_known AND NOT agrees) AS n_mismatch
    FROM (
        SELECT *, EXISTS (FROM api_stations s WHERE s.id = r.location_id) AS station_known,
            EXISTS (
                FROM v_sensors s WHERE s.location_id = r.location_id AND s.sensor_id = r.sensors_id) AS sensor_known,
            EXISTS (
                FROM v_sensors s WHERE s.location_id = r.location_id AND s.sensor_id = r.sensors_id
                    AND s.param IS NOT DISTINCT FROM r.parameter AND s.units IS NOT DISTINCT FROM r.units) AS agrees
        FROM raw_readings r)
    GROUP BY ALL""")

DIMENSION_KEY_AUDIT = with_views("""
    SELECT 'stations' AS table_name, location_id::VARCHAR AS key_text, count(*) AS n_records,
        count(DISTINCT struct_pack(country_code, provider_name, is_monitor)) AS n_variants,
        (SELECT count(*) FROM v_valid r WHERE r.location_id = s.location_id) AS n_readings
    FROM v_stations s GROUP BY location_id HAVING count(*) > 1
    UNION ALL
    SELECT 'countries', country_code, count(*), count(DISTINCT struct_pack(country_name)),
        (SELECT count(*) FROM v_valid JOIN v_station_countries s USING (location_id)
            WHERE s.country_code = c.country_code)
    FROM v_countries c GROUP BY country_code HAVING count(*) > 1""")

PROVIDER_VALUE_DRIFT = with_views("""
    WITH owned AS (
        SELECT provider_name, parameter, (reading_month + to_months(back))::DATE AS reading_month, value, back
        FROM v_concentrations LEFT JOIN v_station_providers USING (location_id), (VALUES (0), (1)) t(back)),
    steps AS (
        SELECT *, coalesce(lead(value) OVER rising - value, 0) AS width,
            abs(sum(1 - back) OVER rising / sum(1 - back) OVER whole
                - sum(back) OVER rising / sum(back) OVER whole) AS gap
        FROM owned
        WINDOW whole AS (PARTITION BY provider_name, parameter, reading_month),
            rising AS (PARTITION BY provider_name, parameter, reading_month ORDER BY value))
    SELECT provider_name, parameter, reading_month,
        count(*) FILTER (back = 0) AS n_readings, count(*) FILTER (back = 1) AS n_previous,
        max(gap) AS ks_distance, sum(gap * width) AS area_distance
    FROM steps GROUP BY ALL HAVING n_readings > 0 AND n_previous > 0""")
