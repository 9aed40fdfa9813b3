"""Identify potentially redundant stations by their correlation with nearby stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.operators.series import STATION_SERIES_KEYS, hourly_slots
from airledger.operators.spatial import pairs_within
from airledger.runtime import materialize

_MIN_VALUE_RANGE = 1e-9
_TIE_DECIMALS = 6


def _pairwise_correlations(
    daily: DataFrame, radius_km: float, min_hours: int
) -> DataFrame:
    """Correlate each pair of nearby series once, joining on grid cell and date with a day's hours in one row."""
    join_keys = ["parameter", "reading_date"]
    station_cols = ["location_id", "lat", "lon", "slots"]
    targets = daily.select(*join_keys, *station_cols).toDF(
        *join_keys, "other_id", "other_lat", "other_lon", "other_slots"
    )
    pairs = pairs_within(daily, targets, radius_km, join_keys).filter(
        F.col("location_id") < F.col("other_id")
    )
    pair_keys = [*STATION_SERIES_KEYS, "other_id", "distance_km"]
    hourly = pairs.select(
        *pair_keys, F.inline(F.arrays_zip("slots", "other_slots"))
    ).toDF(*pair_keys, "x", "y")
    overlapping_hours = hourly.filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    ).groupBy(*pair_keys)
    pair_stats = overlapping_hours.agg(
        F.count("*").alias("n_hours"),
        F.try_divide(
            F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
        ).alias("correlation"),
        F.least(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("span"),
    )
    return pair_stats.filter(
        (F.col("n_hours") >= min_hours) & (F.col("span") >= _MIN_VALUE_RANGE)
    )


def find_most_correlated_neighbours(
    readings: DataFrame, positions: DataFrame, radius_km: float, min_hours: int
) -> DataFrame:
    """Return the neighbour with the highest correlation of hourly means, per geolocated station and parameter.

    Candidates must be within ``radius_km`` and overlap for at least ``min_hours``, over which neither series
    is constant. Ties go to the smaller ID, and series without candidates get nulls. Every candidate is scored,
    so compute cost grows with their number; only daily rows and per-pair aggregates are shuffled.
    """
    coordinates = positions.select("location_id", "lat", "lon")
    daily = materialize(
        lookup(
            hourly_slots(readings, STATION_SERIES_KEYS),
            coordinates,
            ["location_id"],
            "inner",
        )
    )
    ids = F.col("location_id"), F.col("other_id")
    directions = [
        F.struct(src.alias("station"), dst.alias("twin_id"))
        for src, dst in (ids, ids[::-1])
    ]
    directed_pairs = _pairwise_correlations(daily, radius_km, min_hours).select(
        "*", F.inline(F.array(*directions))
    )
    match_cols = ["twin_id", "n_hours", "correlation", "distance_km"]
    best_matches = directed_pairs.groupBy(
        F.col("station").alias("location_id"), "parameter"
    ).agg(
        F.count("*").alias("n_candidates"),
        F.min(F.struct(-F.round("correlation", _TIE_DECIMALS), *match_cols)).alias(
            "best"
        ),
    )
    series = (
        daily.select(*STATION_SERIES_KEYS)
        .distinct()
        .join(best_matches, list(STATION_SERIES_KEYS), "left")
    )
    return series.fillna({"n_candidates": 0}).select(
        *STATION_SERIES_KEYS, "n_candidates", *[f"best.{c}" for c in match_cols]
    )
