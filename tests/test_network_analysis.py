"""Test trends, redundant stations and source factors on synthetic data with known results."""

from itertools import product

import numpy as np
import pytest

from airledger.models import source_factors
from airledger.plans.geography import redundant_stations
from airledger.plans.station_levels import station_trends
from tests.made_up import timestamp_at, landing, make_reading, station, collect_tuples

PARAMETERS = ["pm25", "pm10", "no2", "o3"]


def test_trend_is_robust_to_outlier_day(spark, tmp_path):
    daily_levels = {1: [10, 11, 900, 13, 14], 2: [5, 5, 5], 3: [1, 2]}
    rows = [
        make_reading(timestamp_at(24 * day + hour), float(level), station_id)
        for station_id, series in daily_levels.items()
        for (day, level), hour in product(enumerate(series), range(18))
    ]
    rows += [make_reading(timestamp_at(24 * 9 + hour), 3.0, 3) for hour in range(17)]
    trends_df = station_trends(spark, landing(tmp_path, raw_readings=rows))
    assert collect_tuples(trends_df) == [
        (1, "pm25", 5, 365.25, 6, 0.6),
        (2, "pm25", 3, 0.0, 0, 0.0),
    ]


def test_redundant_stations_require_proximity_variance_and_24_overlapping_hours(
    spark, tmp_path
):
    increasing = range(24)
    series = {
        1: increasing,
        2: range(0, 48, 2),
        3: increasing,
        4: [5] * 24,
        5: range(23),
        6: increasing,
        7: increasing[::-1],
    }
    rows = [
        make_reading(timestamp_at(hour), float(value), station_id)
        for station_id, values in series.items()
        for hour, value in enumerate(values)
    ]
    stations = [
        station(station_id, lat=50.45 if station_id == 6 else 50.0)
        for station_id in series
    ]
    redundant_df = redundant_stations(
        spark, landing(tmp_path, raw_readings=rows, api_stations=stations)
    )
    assert collect_tuples(
        redundant_df, "location_id", "n_candidates", "twin_id", "n_hours"
    ) == [
        (1, 3, 2, 24),
        (2, 3, 1, 24),
        (3, 3, 1, 24),
        (4, 0, None, None),
        (5, 0, None, None),
        (6, 0, None, None),
        (7, 3, 1, 24),
    ]


@pytest.mark.parametrize(
    ("weights", "noise"),
    [
        ([[5, 8, 1, 0], [1, 2, 9, 0], [0, 1, 0, 9]], 0.1),
        ([[5, 8, 1, 0], [1, 2, 9, 0], [0, 1, 0, 9]], 0.0),
        ([[1, 2, 3, 0], [0, 0, 0, 0], [0, 0, 0, 0]], 0.0),
    ],
)
def test_nmf_reconstruction_error_is_close_to_svd_optimum(spark, weights, noise):
    rng = np.random.default_rng(1)
    values = (
        rng.lognormal(size=(400, 3))
        @ np.array(weights)
        * rng.lognormal(0, noise, (400, 4))
    )
    values[0] = 0
    schema = ", ".join(["id long", *[f"{name} double" for name in PARAMETERS]])
    samples_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(values.tolist())], schema
    )
    result = (
        source_factors.fit(samples_df, PARAMETERS).split(samples_df, ["id"]).toArrow()
    )
    observed = result["observed"].to_numpy().reshape(-1, 4)
    contributions = np.stack(
        [result[f"part_{i}"].to_numpy().reshape(-1, 4) for i in (1, 2, 3)]
    )
    scales = np.where(observed.any(axis=0), observed.mean(axis=0), 1)
    min_squared_error = np.linalg.svd(observed / scales, compute_uv=False)[-1] ** 2
    assert (contributions >= 0).all() and all(
        np.linalg.matrix_rank(contribution, tol=1e-6) <= 1
        for contribution in contributions
    )
    assert np.square(
        (observed - contributions.sum(axis=0)) / scales
    ).sum() <= 1.25 * min_squared_error + 1e-6 * len(values)
