"""Spatial analyses of stations and pollutant concentrations. Distances are great-circle, in km."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import utc_date, utc_month
from airledger.functions.geo import distance_km, grid_index, is_valid_coordinate
from airledger.functions.quality import exceeds
from airledger.operators.cleaning import (
    concentration_readings,
    filter_mass_units,
    pollutant_readings,
    filter_valid_time,
)
from airledger.operators.colocation import monitor_targets, pair_with_monitors
from airledger.operators.components import connected_components, add_component_labels
from airledger.operators.dimensions import station_positions
from airledger.operators.hot_spots import gi_star
from airledger.operators.joins import lookup
from airledger.operators.neighbourhoods import neighbour_medians
from airledger.operators.redundancy import find_most_correlated_neighbours
from airledger.operators.series import hourly_means
from airledger.operators.spatial import (
    single_linkage_clusters,
    nearest_within,
    with_grid_nodes,
)
from airledger.plans.limits import PM10_DAILY_LIMIT
from airledger.rules import DEFAULT_YEAR
from airledger.runtime import materialize
from airledger.sources.landing import read_raw, read_stations

_CELLS_PER_DEGREE = 2
_NODES_PER_DEGREE = 4


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_positions(read_stations(spark, data_dir))


def _with_grid_cell(readings: DataFrame) -> DataFrame:
    """Filter to readings with valid coordinates and add their half-degree grid cell."""
    lat, lon = F.col("lat"), F.col("lon")
    cell_columns = {
        "cell_row": grid_index(lat, _CELLS_PER_DEGREE),
        "cell_col": grid_index(lon, _CELLS_PER_DEGREE),
    }
    return readings.filter(is_valid_coordinate(lat, lon)).withColumns(cell_columns)


def nearest_monitor(spark: SparkSession, data_dir: str, km: float = 50.0) -> DataFrame:
    """Find the nearest regulatory monitor within ``km``, if any, for each non-monitor station.

    This shows which low-cost devices can be validated against a monitor. Ties go to the smallest monitor id.
    """
    positions = materialize(_read_positions(spark, data_dir))
    devices = positions.filter(~F.col("is_monitor"))
    nearest = materialize(nearest_within(devices, monitor_targets(positions), km))
    return lookup(devices, nearest, ["lat", "lon"]).select(
        "location_id", F.col("other_id").alias("monitor_id"), "distance_km"
    )


def low_cost_vs_monitor(
    spark: SparkSession, data_dir: str, km: float = 1.0
) -> DataFrame:
    """Compare each low-cost device's pm25 with each monitor within ``km``, over the hours that both report.

    Colocated instruments sample the same air, so a ``ratio`` far from 1 indicates device bias.
    """
    hourly = materialize(
        hourly_means(
            concentration_readings(read_raw(spark, data_dir), ["pm25"]), ["location_id"]
        )
    )
    pair_means = (
        pair_with_monitors(hourly, _read_positions(spark, data_dir), km)
        .groupBy("location_id", "monitor_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("value").alias("device_mean"),
            F.avg("monitor_value").alias("monitor_mean"),
        )
    )
    return pair_means.withColumn("ratio", F.try_divide("device_mean", "monitor_mean"))


def neighbour_check(
    spark: SparkSession, data_dir: str, km: float = 20.0, min_neighbours: int = 2
) -> DataFrame:
    """Compare each station's daily pm10 mean with the median of its neighbours within ``km``.

    A mean over twice or under half the median is flagged as ``suspect``. Particulate matter disperses
    widely, so such an outlier is more likely an instrument fault than a local effect.
    """
    readings = concentration_readings(read_raw(spark, data_dir), ["pm10"]).withColumn(
        "reading_date", utc_date("datetime")
    )
    daily_means = readings.groupBy("location_id", "reading_date").agg(
        F.avg("value").alias("value")
    )
    with_medians = neighbour_medians(
        daily_means.join(_read_positions(spark, data_dir), "location_id"),
        km,
        ["reading_date"],
    )
    day_mean = F.col("value")
    neighbour_median = F.col("neighbour_median")
    is_suspect = (
        F.greatest(day_mean - 2 * neighbour_median, neighbour_median - 2 * day_mean)
        > 1e-6
    )
    return with_medians.filter(F.col("n_neighbours") >= min_neighbours).select(
        "location_id",
        "reading_date",
        day_mean.alias("day_mean"),
        "n_neighbours",
        neighbour_median,
        is_suspect.alias("suspect"),
    )


def colocated_sites(spark: SparkSession, data_dir: str, km: float = 0.3) -> DataFrame:
    """Group stations into sites by single-linkage clustering with a distance threshold of ``km``.

    ``site_id`` is the smallest station id in the cluster. Providers often list the same physical site under
    different ids, so it would otherwise be counted more than once.
    """
    clusters = single_linkage_clusters(
        materialize(_read_positions(spark, data_dir)), km
    )
    sites = materialize(clusters.withColumnRenamed("component", "site_id"))
    site_sizes = sites.groupBy("site_id").agg(F.count("*").alias("site_size"))
    return lookup(sites, site_sizes, ["site_id"], "inner").select(
        "location_id", "site_id", "site_size"
    )


def station_moves(spark: SparkSession, data_dir: str, min_km: float = 0.1) -> DataFrame:
    """Find the days on which a station is over ``min_km`` from its position on its previous reporting day.

    A time series is not comparable across a move. Each day's position comes from that day's last reading.
    """
    valid_readings = filter_valid_time(
        read_raw(spark, data_dir)
        .dropna(subset="location_id")
        .filter(is_valid_coordinate(F.col("lat"), F.col("lon")))
    )
    daily_positions = valid_readings.groupBy(
        "location_id", utc_date("datetime").alias("moved_on")
    ).agg(F.max(F.struct("datetime", "lat", "lon")).alias("here"))
    with_previous = daily_positions.withColumn(
        "before",
        F.lag("here").over(Window.partitionBy("location_id").orderBy("moved_on")),
    )
    coordinates = [
        F.col(name) for name in ("before.lat", "before.lon", "here.lat", "here.lon")
    ]
    with_distance = with_previous.select(
        "location_id", "moved_on", *coordinates, distance_km(*coordinates)
    )
    moves = with_distance.toDF(
        "location_id",
        "moved_on",
        "from_lat",
        "from_lon",
        "to_lat",
        "to_lon",
        "distance_km",
    )
    return moves.filter(F.col("distance_km") > min_km)


def grid_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean concentrations per half-degree cell, weighting stations equally.

    Readings are assigned to cells by their own coordinates, so a station that moved contributes to each
    cell it reported from.
    """
    group_keys = ["cell_row", "cell_col", "parameter", "reading_month"]
    readings = _with_grid_cell(
        concentration_readings(read_raw(spark, data_dir))
    ).withColumn("reading_month", utc_month("datetime"))
    station_means = readings.groupBy(*group_keys, "location_id").agg(
        F.avg("value").alias("value")
    )
    return station_means.groupBy(*group_keys).agg(
        F.count("*").alias("n_stations"), F.avg("value").alias("mean_value")
    )


def interpolate_pm25_map(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, km: float = 30.0
) -> DataFrame:
    """Interpolate annual mean pm25 onto a quarter-degree grid by inverse squared distance weighting.

    Only stations within ``km`` of a node contribute, and nodes with none are omitted. Distances are
    clamped to a minimum of 1 km so that a very close station does not take all the weight.
    """
    readings = concentration_readings(read_raw(spark, data_dir), ["pm25"]).filter(
        F.year(utc_date("datetime")) == year
    )
    annual_means = readings.groupBy("location_id").agg(F.avg("value").alias("level"))
    station_node_pairs = with_grid_nodes(
        annual_means.join(_read_positions(spark, data_dir), "location_id"),
        km,
        _NODES_PER_DEGREE,
    )
    weight = 1 / F.greatest("distance_km", F.lit(1.0)) ** 2
    return station_node_pairs.groupBy("node_row", "node_col").agg(
        F.count("*").alias("n_stations"),
        (F.sum(weight * F.col("level")) / F.sum(weight)).alias("estimate"),
    )


def _cell_day_id(
    days: Column | int, rows: Column | int, columns: Column | int
) -> Column | int:
    """Encode (date, row, column) as an order-preserving integer id, with neighbours at fixed offsets."""
    return (days * 1024 + rows) * 1024 + columns


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily pm10 exceedances into events, connected across adjacent half-degree cells and consecutive days.

    This reports one weather system as a single event rather than hundreds of station exceedances. An
    event is identified by its smallest (date, row, column).
    """
    readings = _with_grid_cell(
        pollutant_readings(filter_mass_units(read_raw(spark, data_dir)), ["pm10"])
    )
    by_cell_day = readings.groupBy(
        utc_date("datetime").alias("date"), "cell_row", "cell_col"
    )
    daily_means = by_cell_day.agg(F.avg("value").alias("mean"))
    node_id = _cell_day_id(
        F.unix_date("date").cast("long"), F.col("cell_row"), F.col("cell_col")
    )
    exceedances = materialize(
        daily_means.filter(exceeds("mean", PM10_DAILY_LIMIT)).withColumn(
            "node", node_id
        )
    )

    id_offsets = [
        id_offset
        for deltas in product((-1, 0, 1), repeat=3)
        if (id_offset := _cell_day_id(*deltas)) > 0
    ]
    candidate_edges = exceedances.select(
        "node", F.explode(F.lit(id_offsets)).alias("step")
    ).select("node", (F.col("node") + F.col("step")).alias("other"))
    edges = candidate_edges.join(
        exceedances.select(F.col("node").alias("other")), "other", "left_semi"
    )
    first_cell_day = F.min(F.struct("date", "cell_row", "cell_col"))
    events = (
        add_component_labels(exceedances, "node", connected_components(edges))
        .groupBy("component")
        .agg(
            first_cell_day["date"].alias("first_date"),
            first_cell_day["cell_row"].alias("first_row"),
            first_cell_day["cell_col"].alias("first_col"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_cell_days"),
            F.count_distinct("cell_row", "cell_col").alias("n_cells"),
            F.max("mean").alias("peak_mean"),
        )
    )
    return events.drop("component")


def redundant_stations(
    spark: SparkSession, data_dir: str, km: float = 50.0, min_hours: int = 24
) -> DataFrame:
    """For each station and pollutant, find the neighbour within ``km`` with the highest hourly correlation.

    A correlation near 1 means the station is largely redundant. A null ``twin_id`` means it has no substitute.
    """
    return find_most_correlated_neighbours(
        concentration_readings(read_raw(spark, data_dir)),
        _read_positions(spark, data_dir),
        km,
        min_hours,
    )


def pollution_hot_spots(
    spark: SparkSession, data_dir: str, km: float = 50.0
) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic per station, pollutant and month.

    It compares the mean of the stations within ``km`` with the network mean, since a cluster of high values
    is stronger evidence than a single one. A ``z_score`` above 2 marks a hot spot, and below -2 a cold spot.
    """
    group_keys = ["parameter", "reading_month"]
    readings = concentration_readings(read_raw(spark, data_dir)).withColumn(
        "reading_month", utc_month("datetime")
    )
    monthly_means = readings.groupBy("location_id", *group_keys).agg(
        F.avg("value").alias("value")
    )
    scored = gi_star(
        lookup(
            monthly_means,
            _read_positions(spark, data_dir).drop("is_monitor"),
            ["location_id"],
            "inner",
        ),
        km,
        group_keys,
    )
    return scored.select(
        "location_id",
        *group_keys,
        F.col("value").alias("mean_value"),
        "n_nearby",
        "nearby_mean",
        "z_score",
    )
