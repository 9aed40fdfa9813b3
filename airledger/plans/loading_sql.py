"""DuckDB SQL equivalents of the ``loading`` plans."""

from airledger.plans.views_sql import (
    ENRICHED_COLUMNS,
    enrich_measurements_sql,
    with_views,
)

LOAD_STATIONS = with_views("SELECT * FROM v_fetched_stations")

LOAD_SENSORS = with_views("SELECT * FROM v_fetched_sensors")

STATIONS_RUNNING_TOTAL = with_views("""
    SELECT *, sum(n_stations) OVER (ORDER BY country_id)::BIGINT AS running_total
    FROM (
        SELECT country_id, country_code, coalesce(sum(n_records), 0)::BIGINT AS n_stations
        FROM v_countries LEFT JOIN v_european_pages USING (country_id) GROUP BY ALL)""")

RESUME_MEASUREMENTS_LOAD = with_views("""
    WITH actions AS (
        SELECT src_month, CASE
            WHEN src_month IN (SELECT src_month FROM v_commits WHERE src_year = 2023) THEN 'skipped'
            WHEN src_month IN (
                SELECT src_month FROM raw_readings WHERE src_year = 2023 AND src_location_id IN (FROM v_monitors)
            ) THEN 'loaded'
            ELSE 'no_input' END AS action
        FROM v_months)
    SELECT *, sum(n_rows) OVER ()::BIGINT AS run_total
    FROM (
        SELECT a.src_month, action, count(m.src_month) AS n_rows
        FROM actions a
        LEFT JOIN v_monitor_rows m ON m.src_year = 2023 AND m.src_month = a.src_month AND action = 'loaded'
        GROUP BY ALL)""")

RELOAD_STALE_MONTHS = with_views(
    """
    SELECT s.*,
        (SELECT count(*) FROM v_monitor_rows m WHERE (m.src_year, m.src_month) = (s.src_year, s.src_month)) AS n_rows
    FROM (
        SELECT src_year, src_month, committed_at, count(*) AS n_new_files
        FROM v_commits JOIN v_files USING (src_year, src_month)
        WHERE last_modified > committed_at AND src_location_id IN (FROM v_monitors) GROUP BY ALL) s"""
)

ENRICH_MEASUREMENTS = with_views(
    f"SELECT {ENRICHED_COLUMNS} FROM v_enriched WHERE src_year = 2023"
)

BACKFILL_ALL_YEARS = with_views(
    f"""
    WITH stored AS (
        SELECT src_year, src_month, count(*) AS n,
            count(*) FILTER (year(instant) <> src_year OR month(instant) <> src_month) AS elsewhere
        FROM v_monitor_rows GROUP BY ALL),
    joined AS (
        SELECT src_year, src_month, count(*) AS n FROM {enrich_measurements_sql("v_monitor_rows", "v_stations")} GROUP BY ALL)
    SELECT src_year, src_month, coalesce(stored.n, 0) AS n_measurements, coalesce(joined.n, 0) AS n_enriched,
        coalesce(elsewhere, 0) AS n_other_month
    FROM (SELECT src_year, unnest(range(1, 13))::INT AS src_month FROM (SELECT DISTINCT src_year FROM raw_readings))
    LEFT JOIN stored USING (src_year, src_month) LEFT JOIN joined USING (src_year, src_month)"""
)

REENRICH_AFTER_STATION_REFRESH = with_views(
    f"""
    SELECT country_code, provider_name, is_monitor, count(*) AS n_rows, count(DISTINCT location_id) AS n_stations
    FROM {enrich_measurements_sql("v_monitor_rows", "v_fetched_stations")} WHERE src_year = 2023 GROUP BY ALL"""
)

AUDIT_CATALOGUE_REFRESH = with_views(
    """
    WITH earlier AS (
        SELECT country_code, location_id, bool_or(is_monitor IS TRUE) AS was_monitor FROM v_stations
        WHERE country_code IN (SELECT country_code FROM v_countries) GROUP BY ALL),
    later AS (
        SELECT country_code, location_id, bool_or(is_monitor IS TRUE) AS is_monitor FROM v_fetched_stations
        WHERE location_id IS NOT NULL GROUP BY ALL),
    changes AS (
        SELECT coalesce(e.country_code, l.country_code) AS country_code,
            count(e.location_id) AS n_before, count(l.location_id) AS n_after,
            count(*) FILTER (l.location_id IS NULL) AS n_vanished, count(*) FILTER (e.location_id IS NULL) AS n_new,
            count(*) FILTER (was_monitor) AS monitors_before,
            count(*) FILTER (was_monitor AND is_monitor IS NOT TRUE) AS monitors_lost,
            monitors_lost > 2 AND 2 * monitors_lost > monitors_before AS suspect
        FROM earlier e FULL JOIN later l ON e.country_code = l.country_code AND e.location_id = l.location_id
        GROUP BY 1)
    SELECT *, CASE WHEN bool_or(suspect) OVER () THEN n_before ELSE n_after END AS n_stored FROM changes"""
)

UNDO_STATION_REFRESH = with_views(f"""
    WITH earlier AS (
        SELECT src_month, {ENRICHED_COLUMNS} FROM {enrich_measurements_sql("v_monitor_rows", "v_stations")}
        WHERE src_year = 2023),
    later AS (
        SELECT src_month, {ENRICHED_COLUMNS} FROM {enrich_measurements_sql("v_monitor_rows", "v_fetched_stations")}
        WHERE src_year = 2023),
    removed AS (SELECT src_month, count(*) AS n FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL),
    added AS (SELECT src_month, count(*) AS n FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL)
    SELECT src_month, n_rows, coalesce(removed.n, 0) AS n_removed, coalesce(added.n, 0) AS n_added,
        0::BIGINT AS n_not_restored
    FROM (SELECT src_month, count(*) AS n_rows FROM earlier GROUP BY ALL)
    LEFT JOIN removed USING (src_month) LEFT JOIN added USING (src_month)""")

PUBLISH_BY_COUNTRY_AND_MONTH = with_views("""
    SELECT country_code, date_trunc('month', instant)::DATE AS reading_month, count(*) AS n_rows,
        count(DISTINCT location_id) AS n_stations, min(instant) AS first_time, max(instant) AS last_time
    FROM v_enriched WHERE src_year = 2023 GROUP BY ALL""")

SYNC_STORE_WITH_MONITORS = with_views("""
    WITH labelled AS (
        SELECT src_location_id, src_month, src_location_id IN (FROM v_monitors) AS was,
            (SELECT bool_or(is_monitor IS TRUE) FROM v_fetched_stations s WHERE s.location_id = src_location_id) AS now
        FROM v_valid WHERE src_year = 2023 AND src_month BETWEEN 1 AND 12)
    SELECT src_location_id, src_month,
        CASE WHEN NOT was THEN 'added' WHEN NOT now THEN 'withdrawn' ELSE 'kept' END AS change,
        count(*) FILTER (was) AS rows_before, count(*) FILTER (now IS NOT FALSE) AS rows_after
    FROM labelled WHERE was OR now GROUP BY ALL""")
