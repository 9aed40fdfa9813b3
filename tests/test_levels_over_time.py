"""Tests for drift, change point and hot spot detection against brute-force and hand-computed results."""

from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.operators.change_points import find_segment_starts
from airledger.plans.audits import provider_value_drift
from airledger.plans.geography import pollution_hot_spots
from airledger.plans.predictions import level_change_points
from tests.made_up import timestamp_at, landing, make_reading, station, collect_tuples
from tests.sessions import NO_COALESCE_CONF, create_session


@settings(deadline=None)
@given(
    st.lists(st.floats(0, 9), min_size=1, max_size=11),
    st.integers(1, 4),
    st.sampled_from([0.1, 2.0]),
)
def test_segmentation_cost_matches_brute_force_minimum(values, min_length, penalty):
    def compute_cost(breakpoints):
        segments = [
            np.array(values[start:end])
            for start, end in pairwise([0, *breakpoints, len(values)])
        ]
        is_valid = not breakpoints or min(map(len, segments)) >= min_length
        return (
            sum(segment.var() * len(segment) for segment in segments)
            + penalty * len(breakpoints)
            if is_valid
            else np.inf
        )

    starts = find_segment_starts(np.array(values), min_length, penalty)
    candidates = (
        breakpoints
        for n_breakpoints in range(len(values))
        for breakpoints in combinations(range(1, len(values)), n_breakpoints)
    )
    assert starts[0] == 0 and compute_cost(sorted(set(starts))[1:]) == pytest.approx(
        min(map(compute_cost, candidates)), abs=1e-9
    )


def test_detects_level_shift_but_does_not_split_short_series(spark, tmp_path):
    rows = [
        make_reading(timestamp_at(48 * day), value)
        for day in range(20)
        for value in ((30.0, 50.0) if day < 12 else (4.0,))
    ]
    rows += [
        make_reading(timestamp_at(24 * day), 500.0 * (day > 6), station=2)
        for day in range(13)
    ]
    periods_df = level_change_points(spark, landing(tmp_path, raw_readings=rows))
    assert collect_tuples(
        periods_df.groupBy("location_id", "period_start", "period_mean").count()
    ) == [
        (1, date(2023, 3, 15), 40.0, 12),
        (1, date(2023, 4, 8), 4.0, 8),
        (2, date(2023, 3, 15), pytest.approx(3000 / 13), 13),
    ]


def test_drift_is_exact_when_month_spans_multiple_partitions(spark, tmp_path):
    values_by_month = {
        1: range(40),
        2: [*range(40)] * 2,
        3: range(10, 50),
        5: range(40),
    }
    rows = [
        make_reading(f"2023-0{month}-09 00:00:00", float(value))
        for month in values_by_month
        for value in values_by_month[month]
    ]
    stations = [station(1), station(1), station(1, provider=None)]
    data_dir = landing(tmp_path, raw_readings=rows, api_stations=stations)
    drift_df = provider_value_drift(
        create_session(spark, NO_COALESCE_CONF), data_dir
    ).drop("parameter")
    expected_drift = [
        (date(2023, 2, 1), 80, 40, 0.0, 0.0),
        (date(2023, 3, 1), 40, 80, pytest.approx(0.25), pytest.approx(10)),
    ]
    assert collect_tuples(drift_df) == [
        (provider, *row) for provider in ("Agency A", None) for row in expected_drift
    ]


def test_detects_hot_spot_across_antimeridian(either_spark, tmp_path):
    coords_by_station = {
        1: (0.0, 179.9),
        2: (0.0, -179.9),
        3: (40.0, 0.0),
        4: (40.0, 0.0),
        5: (None, None),
    }
    rows = [
        make_reading(value=value, station=location_id)
        for location_id, value in enumerate((30.0, 30.0, 10.0, 10.0, 99.0), 1)
    ]
    rows += [
        make_reading(value=5.0, station=location_id, parameter="o3")
        for location_id in (1, 3)
    ]
    rows += [
        make_reading(value=float(location_id), station=location_id, parameter="so2")
        for location_id in (1, 2)
    ]
    data_dir = landing(
        tmp_path,
        raw_readings=rows,
        api_stations=[
            station(location_id, *coords)
            for location_id, coords in coords_by_station.items()
        ],
    )
    high_z = pytest.approx(3**0.5)
    low_z = pytest.approx(-(3**0.5))
    assert collect_tuples(
        pollution_hot_spots(either_spark, data_dir),
        "parameter",
        "location_id",
        "n_nearby",
        "z_score",
    ) == [
        *[("o3", location_id, 1, None) for location_id in (1, 3)],
        *[
            ("pm25", location_id, 2, high_z if location_id < 3 else low_z)
            for location_id in (1, 2, 3, 4)
        ],
        *[("so2", location_id, 2, None) for location_id in (1, 2)],
    ]
