"""DuckDB SQL equivalents of the ``inventory`` plans."""

from airledger.plans.views_sql import parse_timestamp_sql, with_views

ARCHIVE_MANIFEST = with_views(
    """
    SELECT src_location_id, src_month, regexp_replace(object_key, '[^/]*$', '') AS folder, count(*) AS n_files
    FROM v_files WHERE src_year = 2023 AND src_location_id IN (FROM v_monitors) GROUP BY ALL"""
)

ARCHIVE_FOLDERS_BY_MONTH = with_views("""
    SELECT src_month, count(DISTINCT src_location_id) AS n_folders, count(object_key) AS n_files,
        coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM v_months
    LEFT JOIN (SELECT * FROM v_files WHERE src_year = 2023 AND src_location_id IN (FROM v_monitors)) USING (src_month)
    GROUP BY ALL""")

RECONCILE_LISTING_WITH_ROWS = with_views("""
    SELECT *, CASE WHEN n_rows = 0 THEN 'no_rows' WHEN n_files = 0 THEN 'not_listed' ELSE 'both' END AS status
    FROM (
        SELECT src_location_id, src_year, src_month, count(*) FILTER (listed) AS n_files,
            count(*) FILTER (NOT listed) AS n_rows
        FROM (
            SELECT src_location_id, src_year, src_month, true AS listed FROM v_files
            UNION ALL SELECT src_location_id, src_year, src_month, false FROM raw_readings)
        GROUP BY ALL)""")

SILENT_MONITORS = with_views(f"""
    WITH service AS (
        SELECT location_id, min({parse_timestamp_sql("datetime_first")}) AS since, max({parse_timestamp_sql("datetime_last")}) AS till
        FROM v_stations WHERE location_id IN (FROM v_monitors) GROUP BY ALL),
    due AS (SELECT *, unnest(range(1, 13))::INT AS src_month FROM service),
    delivered AS (SELECT src_location_id AS location_id, src_month FROM v_files WHERE src_year = 2023)
    SELECT location_id, src_month, location_id NOT IN (SELECT location_id FROM delivered) AS silent_all_year
    FROM due ANTI JOIN delivered USING (location_id, src_month)
    WHERE (since IS NULL OR since < make_date(2023, src_month, 1) + INTERVAL 1 MONTH)
        AND (till IS NULL OR till >= make_date(2023, src_month, 1))""")

DELIVERY_LAG_BY_PROVIDER = with_views("""
    SELECT provider_name, len(lags) AS n_rows, lags[(len(lags) + 1) // 2] AS median_lag_s,
        lags[(95 * len(lags) + 99) // 100] AS p95_lag_s, n_over_72h
    FROM (
        SELECT provider_name, list_sort(list(lag)) AS lags, count(*) FILTER (lag > 259200) AS n_over_72h
        FROM (
            SELECT location_id, floor((epoch_us(delivered_at) - epoch_us(instant)) / 1e6)::BIGINT AS lag
            FROM v_raw WHERE instant IS NOT NULL)
        LEFT JOIN v_station_providers USING (location_id) GROUP BY ALL)""")
