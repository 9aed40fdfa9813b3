"""DuckDB SQL equivalents of the ``geography`` plans, using brute-force pairwise distances."""

from airledger.plans.views_sql import distance, with_views

_DISTANCE_KM = distance("a.lat", "a.lon", "b.lat", "b.lon")

NEAREST_MONITOR = with_views(
    f"""
    SELECT a.location_id, b.location_id AS monitor_id, CASE WHEN b.is_monitor THEN {_DISTANCE_KM} END AS distance_km
    FROM v_positions a LEFT JOIN v_positions b ON b.is_monitor AND {_DISTANCE_KM} <= 50
    WHERE NOT a.is_monitor
    QUALIFY row_number() OVER (PARTITION BY a.location_id ORDER BY round(distance_km, 6), b.location_id) = 1"""
)

LOW_COST_VS_MONITOR = with_views(f"""
    WITH pairs AS (
        SELECT a.location_id, b.location_id AS monitor_id
        FROM v_positions a JOIN v_positions b ON NOT a.is_monitor AND b.is_monitor AND {_DISTANCE_KM} <= 1)
    SELECT p.location_id, monitor_id, count(*) AS n_hours, avg(d.value) AS device_mean, avg(m.value) AS monitor_mean,
        avg(d.value) / nullif(avg(m.value), 0) AS ratio
    FROM pairs p
    JOIN v_hourly d ON d.location_id = p.location_id AND d.parameter = 'pm25'
    JOIN v_hourly m ON m.location_id = monitor_id AND m.parameter = 'pm25' AND m.hour_start = d.hour_start
    GROUP BY ALL""")

NEIGHBOUR_CHECK = with_views(
    f"""
    WITH days AS (
        SELECT location_id, lat, lon, reading_date, day_mean
        FROM (
            SELECT location_id, reading_date, avg(value) AS day_mean
            FROM v_concentrations WHERE parameter = 'pm10' GROUP BY ALL)
        JOIN v_positions USING (location_id))
    SELECT *, day_mean - 2 * neighbour_median > 1e-6 OR neighbour_median - 2 * day_mean > 1e-6 AS suspect
    FROM (
        SELECT a.location_id, reading_date, a.day_mean, count(*) AS n_neighbours, median(b.day_mean) AS neighbour_median
        FROM days a JOIN days b USING (reading_date)
        WHERE a.location_id <> b.location_id AND {_DISTANCE_KM} <= 20 GROUP BY ALL HAVING count(*) >= 2)"""
)

COLOCATED_SITES = with_views(
    f"""
    WITH RECURSIVE links AS (
        SELECT a.location_id AS one, b.location_id AS other FROM v_positions a JOIN v_positions b ON {_DISTANCE_KM} <= 0.3),
    reached AS (SELECT * FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other)
    SELECT one AS location_id, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL"""
)

STATION_MOVES = with_views(f"""
    WITH days AS (
        SELECT location_id, instant::DATE AS moved_on, lat, lon FROM v_raw
        WHERE location_id IS NOT NULL AND instant IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        QUALIFY row_number() OVER (
            PARTITION BY location_id, instant::DATE ORDER BY instant DESC, lat DESC, lon DESC) = 1)
    SELECT b.location_id, b.moved_on, a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
        {_DISTANCE_KM} AS distance_km
    FROM days b ASOF JOIN days a ON a.location_id = b.location_id AND b.moved_on > a.moved_on
    WHERE distance_km > 0.1""")

GRID_MONTHLY_MEANS = with_views("""
    SELECT cell_row, cell_col, parameter, reading_month, count(*) AS n_stations, avg(value) AS mean_value
    FROM (
        SELECT floor(2 * lat)::INT AS cell_row, floor(2 * lon)::INT AS cell_col, parameter, reading_month, location_id,
            avg(value) AS value
        FROM v_concentrations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL)
    GROUP BY ALL""")

INTERPOLATE_PM25_MAP = with_views(f"""
    WITH levels AS (
        SELECT level, lat, lon
        FROM (
            SELECT location_id, avg(value) AS level FROM v_concentrations
            WHERE parameter = 'pm25' AND year(instant) = 2023 GROUP BY ALL)
        JOIN v_positions USING (location_id)),
    nodes AS (
        SELECT *, unnest(range(-720, 720))::INT AS node_col
        FROM levels JOIN (SELECT range::INT AS node_row FROM range(-359, 360)) ON abs(node_row / 4 - lat) < 1)
    SELECT node_row, node_col, count(*) AS n_stations,
        sum(level / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS estimate
    FROM (SELECT *, {distance("lat", "lon", "node_row / 4", "node_col / 4")} AS km FROM nodes)
    WHERE km <= 30 GROUP BY ALL""")

REGIONAL_SMOG_EVENTS = with_views(
    """
    WITH RECURSIVE high AS (
        SELECT *, row_number() OVER (ORDER BY reading_date, r, c) AS id
        FROM (
            SELECT reading_date, floor(2 * lat)::INT AS r, floor(2 * lon)::INT AS c, avg(value) AS mean
            FROM v_pollutants
            WHERE parameter = 'pm10' AND units = 'µg/m³' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
            GROUP BY ALL HAVING round(avg(value), 6) > 50)),
    links AS (
        SELECT a.id AS one, b.id AS other
        FROM high a JOIN high b
            ON abs(a.reading_date - b.reading_date) <= 1 AND abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1),
    reached AS (SELECT * FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other)
    SELECT min(reading_date) AS first_date, arg_min(r, id) AS first_row, arg_min(c, id) AS first_col,
        max(reading_date) AS last_date, count(*) AS n_cell_days, count(DISTINCT (r, c)) AS n_cells,
        max(mean) AS peak_mean
    FROM high JOIN (SELECT one AS id, min(other) AS event FROM reached GROUP BY ALL) USING (id) GROUP BY event"""
)

REDUNDANT_STATIONS = with_views(
    f"""
    WITH near AS (
        SELECT a.location_id, b.location_id AS twin_id, {_DISTANCE_KM} AS distance_km
        FROM v_positions a JOIN v_positions b ON a.location_id <> b.location_id AND {_DISTANCE_KM} <= 50),
    candidates AS (
        SELECT n.location_id, x.parameter, twin_id, distance_km, count(*) AS n_hours,
            corr(x.value, y.value) AS correlation
        FROM near n
        JOIN v_hourly x ON x.location_id = n.location_id
        JOIN v_hourly y ON y.location_id = twin_id AND y.parameter = x.parameter AND y.hour_start = x.hour_start
        GROUP BY ALL
        HAVING count(*) >= 24 AND max(x.value) - min(x.value) >= 1e-9 AND max(y.value) - min(y.value) >= 1e-9)
    SELECT location_id, parameter, count(twin_id) OVER (PARTITION BY location_id, parameter) AS n_candidates,
        twin_id, n_hours, correlation, distance_km
    FROM (SELECT DISTINCT location_id, parameter FROM v_hourly JOIN v_positions USING (location_id))
    LEFT JOIN candidates USING (location_id, parameter)
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter ORDER BY round(correlation, 6) DESC, twin_id) = 1"""
)

POLLUTION_HOT_SPOTS = with_views(f"""
    WITH means AS (
        SELECT *, count(*) OVER network AS n,
            avg(mean_value) OVER network AS m, stddev_pop(mean_value) OVER network AS s
        FROM (SELECT location_id, parameter, reading_month, avg(value) AS mean_value FROM v_concentrations GROUP BY ALL)
        JOIN v_positions USING (location_id) WINDOW network AS (PARTITION BY parameter, reading_month)),
    nearby AS (
        SELECT a.*, count(*) AS k, avg(b.mean_value) AS nearby_mean
        FROM means a JOIN means b USING (parameter, reading_month) WHERE {_DISTANCE_KM} <= 50 GROUP BY ALL)
    SELECT location_id, parameter, reading_month, mean_value, k AS n_nearby, nearby_mean,
        CASE WHEN k < n AND s >= 1e-9 THEN (nearby_mean - m) / s * sqrt(k * (n - 1) / (n - k)) END AS z_score
    FROM nearby""")
