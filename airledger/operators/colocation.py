"""Match low-cost devices with co-located regulatory monitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.operators.spatial import pairs_within, patch_neighbours, target_distance
from airledger.runtime import materialize


def monitor_targets(positions_df: DataFrame) -> DataFrame:
    """Return the monitors in ``station_positions``, with columns renamed for the target side of a spatial join."""
    return (
        positions_df.filter("is_monitor")
        .select("location_id", "lat", "lon")
        .toDF("other_id", "other_lat", "other_lon")
    )


def pair_with_monitors(
    hourly_df: DataFrame, positions_df: DataFrame, radius_km: float
) -> DataFrame:
    """Join each device's hourly ``value`` to the ``monitor_value`` of every monitor within ``radius_km``.

    ``hourly_df`` has ``location_id``, ``hour`` and ``value`` columns. Stations with no rows in it are never paired.
    """
    reporting_df = positions_df.join(
        hourly_df.select("location_id").distinct(), "location_id", "left_semi"
    )
    pairs_df = pairs_within(
        reporting_df.filter(~F.col("is_monitor")),
        monitor_targets(reporting_df),
        radius_km,
    )
    pairs_df = pairs_df.select("location_id", F.col("other_id").alias("monitor_id"))
    monitor_hourly_df = hourly_df.select("location_id", "hour", "value").toDF(
        "monitor_id", "hour", "monitor_value"
    )
    return lookup(hourly_df, pairs_df, ["location_id"], "inner").join(
        monitor_hourly_df, ["monitor_id", "hour"]
    )


def with_monitor_mean(
    hourly_df: DataFrame, positions_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return the device rows of ``hourly_df`` with the mean ``monitor_value`` of monitors within ``radius_km``, if any.

    Monitor values are pre-aggregated per position, and once per patch for monitors in range of all its
    devices. This avoids a pairwise join in dense clusters of stations.
    """
    coord_cols = ["lat", "lon"]
    monitor_coord_cols = ["other_lat", "other_lon"]
    positions_df = materialize(positions_df)
    devices_df = positions_df.filter(~F.col("is_monitor"))
    monitors_df = monitor_targets(positions_df).withColumnRenamed(
        "other_id", "location_id"
    )
    points_df, candidates_df = patch_neighbours(
        devices_df.select(*coord_cols).distinct(),
        monitors_df.select(*monitor_coord_cols).distinct(),
        radius_km,
    )
    boundary_pairs_df = lookup(
        points_df, candidates_df.filter(~F.col("_shared")), ["_patch"], "inner"
    ).filter(target_distance() <= radius_km)

    monitor_groups = hourly_df.join(monitors_df, "location_id").groupBy(
        *monitor_coord_cols, "hour"
    )
    totals_df = monitor_groups.agg(
        F.sum("value").alias("total"), F.count("*").alias("n")
    )
    result_df = hourly_df.join(
        lookup(devices_df, points_df, coord_cols, "inner"), "location_id"
    ).withColumns({"sum": F.lit(0.0), "count": F.lit(0)})
    for pairs_df, join_keys in (
        (candidates_df.filter("_shared"), ["_patch", "hour"]),
        (boundary_pairs_df, [*coord_cols, "hour"]),
    ):
        grouped = lookup(totals_df, pairs_df, monitor_coord_cols, "inner").groupBy(
            *join_keys
        )
        sums_df = materialize(
            grouped.agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        )
        running_totals = {
            "sum": F.col("sum") + F.zeroifnull("total"),
            "count": F.col("count") + F.zeroifnull("n"),
        }
        result_df = (
            lookup(result_df, sums_df, join_keys)
            .withColumns(running_totals)
            .drop("total", "n")
        )
    return result_df.select(
        *hourly_df.columns, F.try_divide("sum", "count").alias("monitor_value")
    )
