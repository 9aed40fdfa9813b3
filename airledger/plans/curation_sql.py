"""DuckDB SQL reference queries for the ``curation`` plans."""

from airledger.plans.views_sql import (
    CLEAN_COLUMNS,
    IS_VALID,
    VALUE_IN_MICROGRAMS,
    POLLUTANTS_SQL,
    EXCEEDS_MAX_VALUE,
    utc_offset_sql,
    with_views,
)

CLEAN_READINGS = with_views(f"SELECT {CLEAN_COLUMNS} FROM v_clean")

QUARANTINE_REJECTED_READINGS = f"""
    SELECT src_location_id, src_year, src_month, sensors_id, datetime, parameter,
        CASE WHEN value IS NULL THEN 'null_value' WHEN value < 0 THEN 'negative' ELSE 'above_ceiling' END AS reason
    FROM raw_readings WHERE value IS NULL OR value < 0 OR {EXCEEDS_MAX_VALUE}"""

VALIDATE_CSV_FILES = with_views("""
    SELECT t.object_key, t.object_key IN (SELECT object_key FROM v_late_files) AS key_ok,
        coalesce(lines[1], '') = 'location_id,sensors_id,location,datetime,lat,lon,parameter,units,value' AS header_ok,
        count(f) AS n_lines,
        count(*) FILTER (len(f) <> 9) AS n_wrong_width,
        count(*) FILTER (len(f) = 9 AND list_count([f[1], f[2], f[5], f[6], f[9]])
            > list_count([location_id, sensors_id, lat, lon, value])) AS n_bad_number,
        count(*) FILTER (len(f) = 9 AND instant IS NULL) AS n_bad_time
    FROM v_late_texts t LEFT JOIN v_late_fields USING (object_key) GROUP BY 1, 2, 3""")

_LATEST_READINGS = """
    SELECT sensors_id, instant AS datetime, location_id, parameter, units, value, delivered_at,
        count(*) OVER (PARTITION BY sensors_id, instant) AS n_copies
    FROM v_valid WHERE sensors_id IS NOT NULL AND instant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensors_id, instant
        ORDER BY delivered_at DESC, value DESC, location_id DESC NULLS LAST, parameter DESC NULLS LAST,
            units DESC NULLS LAST) = 1"""

DEDUPE_READINGS = with_views(_LATEST_READINGS)

UPSERT_LATE_CORRECTIONS = with_views(f"""
    WITH stored AS ({_LATEST_READINGS}),
    winners AS (
        SELECT * FROM (
            SELECT sensors_id, datetime, value, delivered_at FROM stored
            UNION ALL
            SELECT sensors_id, instant, value, delivered_at
            FROM v_late_rows WHERE {IS_VALID} AND sensors_id IS NOT NULL AND instant IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY sensors_id, datetime ORDER BY delivered_at DESC, value DESC) = 1)
    SELECT w.*,
        CASE WHEN s.value IS NULL THEN 'inserted' WHEN s.value <> w.value THEN 'updated' ELSE 'unchanged' END AS change
    FROM winners w LEFT JOIN stored s USING (sensors_id, datetime)""")

_DEDUPED_STATIONS = """
    SELECT location_id,
        struct_pack(location_name, country_code, provider_name, is_monitor, lat, lon) AS attributes
    FROM {stations} WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id
        ORDER BY location_name DESC NULLS LAST, country_code DESC NULLS LAST, provider_name DESC NULLS LAST,
            is_monitor DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1"""

UPSERT_STATIONS = with_views(
    f"""
    SELECT location_id, unnest(coalesce(fresh.attributes, stored.attributes)), CASE
        WHEN stored.location_id IS NULL THEN 'inserted'
        WHEN fresh.location_id IS NULL THEN 'absent'
        WHEN fresh.attributes IS DISTINCT FROM stored.attributes THEN 'updated'
        ELSE 'unchanged' END AS change
    FROM ({_DEDUPED_STATIONS.format(stations="v_stations")}) stored
    FULL JOIN ({_DEDUPED_STATIONS.format(stations="v_fetched_stations")}) fresh USING (location_id)"""
)

NORMALIZE_UNITS = with_views(f"""
    SELECT location_id, sensors_id, datetime, parameter, units, value, {VALUE_IN_MICROGRAMS} AS value_ugm3
    FROM v_clean WHERE parameter IN {POLLUTANTS_SQL}""")

LOCAL_TIME_CALENDAR = with_views(f"""
    SELECT location_id, sensors_id, instant AS datetime, value, offset_minutes, clock::DATE AS local_date,
        hour(clock)::INT AS local_hour, dayofweek(clock) IN (0, 6) AS local_is_weekend
    FROM (
        SELECT *, {utc_offset_sql("datetime")} AS offset_minutes, try_cast(trim(datetime)[:19] AS TIMESTAMP) AS clock
        FROM v_valid WHERE instant IS NOT NULL)""")
