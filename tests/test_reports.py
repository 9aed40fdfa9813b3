"""Test limit, level, health and audit reports at their thresholds against hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from airledger.plans import (
    audits,
    limits,
    network_levels,
    sensor_health,
    station_levels,
)
from tests.made_up import (
    UG,
    timestamp_at,
    landing,
    make_reading,
    station,
    collect_tuples,
)

JANUARY = datetime(2023, 1, 1, tzinfo=UTC)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(plan, rows, *columns, stations=(), countries=()):
        data_dir = landing(
            tmp_path, raw_readings=rows, api_stations=stations, api_countries=countries
        )
        result_rows = collect_tuples(plan(spark, data_dir), *columns)
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]

    return run_report


def make_hourly_series(values, first_hour=0, start=JANUARY, **fields):
    """Build one reading per hour, skipping hours whose value is ``None``."""
    return [
        make_reading(timestamp_at(first_hour + i, start), float(v), **fields)
        for i, v in enumerate(values)
        if v is not None
    ]


def day(day_offset, level, hours=18, **fields):
    return make_hourly_series([level] * hours, 24 * day_offset, **fields)


def test_pm10_exceedance_requires_18_hours_and_mean_above_50_with_35_days_allowed(
    report,
):
    rows = [
        row
        for day_offset in range(35)
        for station_id in (1, 2)
        for row in day(day_offset, 50.01, station=station_id, parameter="pm10")
    ]
    rows += (
        day(40, 50, parameter="pm10") * 2 + day(41, 99, hours=17, parameter="pm10") * 2
    )
    rows += day(40, 60, station=2, parameter="pm10") + day(
        42, 99, parameter="pm10", location_id=None
    )
    assert report(limits.pm10_exceedance_days, rows) == [
        (1, 2023, 36, 35, 50.01, False),
        (2, 2023, 36, 36, 60.0, True),
    ]


def test_ozone_windows_require_six_hours_and_are_dated_by_last_hour(report):
    rows = make_hourly_series(
        [120] * 6 + [127], 18, parameter="o3"
    ) + make_hourly_series([300] * 5, station=2, parameter="o3")
    assert report(limits.ozone_daily_max_8h, rows) == [
        (1, date(2023, 1, 1), 1, 120.0, False),
        (1, date(2023, 1, 2), 1, 121.0, True),
    ]


def test_episode_requires_two_consecutive_complete_days_above_25(report):
    rows = (
        day(0, 25.1)
        + day(1, 30)
        + day(2, 25)
        + day(3, 40)
        + day(4, 40, hours=17)
        + day(5, 40)
    )
    assert report(limits.pollution_episodes, rows) == [
        (1, date(2023, 1, 1), date(2023, 1, 2), 2, 30.0)
    ]


def test_aqi_upper_bounds_are_inclusive_and_ties_break_alphabetically(report):
    rows = (
        make_hourly_series([10])
        + make_hourly_series([10.01], 24)
        + make_hourly_series([90], 24, parameter="no2")
        + make_hourly_series([750.5], 48, parameter="so2")
    )
    rows += make_hourly_series([75], 48) + make_hourly_series([999], 72, parameter="co")
    assert report(
        limits.daily_air_quality_index, rows, "level", "driver", "n_pollutants"
    ) == [
        (1, "pm25", 1),
        (2, "no2", 2),
        (6, "so2", 2),
    ]


def test_annual_mean_requires_90_percent_hourly_coverage(report):
    rows = (
        make_hourly_series([25] * 7884)
        + make_hourly_series([25.01] * 7884, station=2)
        + make_hourly_series([99] * 7883, station=3)
    )
    assert report(limits.annual_limit_compliance, rows, "location_id", "verdict") == [
        (1, "within"),
        (2, "above"),
        (3, "too_few_hours"),
    ]


def test_hourly_exceedances_are_checked_against_allowances(report):
    rows = make_hourly_series(
        [200.5] * 18 + [200], parameter="no2"
    ) + make_hourly_series([200.5] * 19, station=2, parameter="no2")
    rows += make_hourly_series(
        [351] * 24 + [350], parameter="so2"
    ) + make_hourly_series([351] * 25, station=2, parameter="so2")
    columns = "location_id", "parameter", "n_exceedances", "over_allowance"
    assert report(limits.hourly_limit_exceedances, rows, *columns) == [
        (1, "no2", 18, False),
        (1, "so2", 24, False),
        (2, "no2", 19, True),
        (2, "so2", 25, True),
    ]


def test_aot40_sums_daylight_excess_over_80_from_may(report):
    may = datetime(2023, 5, 1, tzinfo=UTC)
    rows = make_hourly_series(
        [500, 90] + [None] * 10 + [70, 500], 6, may, parameter="o3"
    ) + make_hourly_series([500], -12, may, parameter="o3")
    assert report(limits.ozone_aot40, rows, "measured", "aot40", "exceeds") == [
        (10.0, 5520.0, False)
    ]


def test_daily_stats_include_duplicates_and_group_by_units(report):
    rows = (
        make_hourly_series([1, 2, 10])
        + make_hourly_series([10])
        + make_hourly_series([7], units="ppb")
        + [make_reading("junk"), make_reading(JANUARY, None)]
    )
    columns = (
        "units",
        "n_readings",
        "n_hours",
        "mean_value",
        "min_value",
        "max_value",
        "median_value",
    )
    assert report(station_levels.daily_station_stats, rows, *columns) == [
        ("ppb", 1, 1, 7.0, 7.0, 7.0, 7.0),
        (UG, 4, 3, 5.75, 1.0, 10.0, 6.0),
    ]


def test_interpolates_three_hour_gaps_but_not_four_hour_gaps(report):
    rows = make_hourly_series([0, None, None, None, 8, None, None, None, None, 20])
    assert report(station_levels.fill_short_gaps, rows, "value", "filled") == [
        (0.0, False),
        (2.0, True),
        (4.0, True),
        (6.0, True),
        (8.0, False),
        (20.0, False),
    ]


def test_weekend_ends_at_utc_midnight_and_zero_weekday_mean_gives_null_ratio(report):
    rows = make_hourly_series([6, 12], 23) + make_hourly_series([6, 0], 23, station=2)
    assert report(
        station_levels.weekend_effect,
        rows,
        "location_id",
        "weekday_mean",
        "weekend_mean",
        "ratio",
    ) == [
        (1, 12.0, 6.0, 0.5),
        (2, 0.0, 6.0, None),
    ]


def test_temperature_is_forward_filled_for_three_hours_and_may_be_negative(report):
    rows = make_hourly_series(
        [-5, 61], 1, parameter="temperature", units="c"
    ) + make_hourly_series([0, 1, None, None, 4, 5])
    actual = report(station_levels.attach_temperature, rows, "value", "temperature")
    assert actual == [(0.0, None), (1.0, -5.0), (4.0, -5.0), (5.0, None)]


def test_monthly_trend_weights_stations_equally_and_missing_months_give_null_comparisons(
    report,
):
    rows = (
        make_hourly_series([10] * 9)
        + make_hourly_series([30], station=2)
        + day(31, 40, 1)
        + day(90, 50, 1)
        + day(365, 60, 1)
    )
    columns = "n_stations", "mean_value", "prev_month_mean", "prev_year_mean"
    stations = [station(1), station(1), station(2)]
    assert report(
        network_levels.country_monthly_trend, rows, *columns, stations=stations
    ) == [
        (1, 40.0, 20.0, None),
        (1, 50.0, None, None),
        (1, 60.0, None, 20.0),
        (2, 20.0, None, None),
    ]


def test_top_ten_ranking_requires_24_hours_and_breaks_ties_by_lowest_id(report):
    rows = [
        row
        for station_id in range(1, 12)
        for row in day(0, 9 if station_id == 11 else 5, 24, station=station_id)
    ]
    stations = [station(station_id) for station_id in range(1, 13)]
    rows += day(0, 99, 23, station=12)
    actual = report(
        network_levels.most_polluted_stations,
        rows,
        "place",
        "location_id",
        stations=stations,
    )
    assert actual == [
        (1, 11),
        *[(station_id + 1, station_id) for station_id in range(1, 10)],
    ]


def test_completeness_counts_distinct_hours_and_requires_18_per_complete_day(report):
    rows = day(0, 5) * 2 + day(1, 5, hours=17) + day(2, -1)
    assert report(sensor_health.sensor_completeness, rows) == [
        (10, date(2023, 1, 1), 35, round(35 / 744, 6), 1)
    ]


def test_outage_requires_three_hour_gap_and_ignores_invalid_values(report):
    rows = make_hourly_series([1, None, 1, -999, -999, 1]) + [
        make_reading(timestamp_at(7.99, JANUARY))
    ]
    [outage] = report(sensor_health.sensor_outages, rows)
    assert outage[:3] == (10, timestamp_at(2, JANUARY), timestamp_at(5, JANUARY))


def test_stuck_run_requires_six_consecutive_equal_hourly_values(report):
    rows = make_hourly_series([7] * 6 + [8] * 5 + [None, 8])
    [stuck_run] = report(sensor_health.stuck_sensor_runs, rows)
    assert {10, 7.0, 6, JANUARY} <= set(stuck_run)


def test_spike_requires_24_readings_and_exceeds_median_by_over_ten_mads(report):
    baseline = [9] * 8 + [10] * 7 + [11] * 7
    rows = (
        make_hourly_series([*baseline, 20, 20.5])
        + make_hourly_series([*baseline, 900], station=2)
        + make_hourly_series([5] * 30 + [900], station=3)
    )
    assert report(sensor_health.robust_spikes, rows, "sensors_id", "value") == [
        (10, 20.5)
    ]


def test_rejected_rows_are_counted_by_rule_with_inclusive_valid_range(report):
    rows = make_hourly_series([0, -0.01, 1000, 1000.01]) + [
        make_reading(value=None),
        make_reading("junk"),
        make_reading(station=9),
    ]
    assert report(
        audits.cleaning_loss_by_provider, rows, stations=[station(1), station(1)]
    ) == [
        ("Agency A", "pm25", 6, 1, 1, 1, 3, 1),
        (None, "pm25", 1, 0, 0, 0, 1, 0),
    ]


def test_counts_duplicates_and_revisions_by_provider(report):
    rows = make_hourly_series([1, 2, 3]) + make_hourly_series([1, 5])
    assert report(audits.revisions_by_provider, rows, stations=[station(1)]) == [
        ("Agency A", 3, 2, 1)
    ]


def test_reference_audit_counts_each_row_under_first_catalogue_mismatch(report):
    rows = [make_reading(), make_reading(location_id=9), make_reading(location_id=None)]
    rows += [make_reading(sensors_id=99, units="ppb"), make_reading(units=None)]
    assert report(
        audits.reading_reference_audit, rows, stations=[station(1), station(1)]
    ) == [(1, 5, 2, 2, 1, 1)]


def test_key_audit_reports_duplicate_keys_and_readings_affected_by_join_fanout(report):
    stations = [
        station(1),
        station(1),
        station(2),
        station(2, monitor=None),
        station(3),
    ]
    countries = [
        {"id": 1, "code": "ES", "name": "Spain"},
        {"id": 2, "code": "ES", "name": None},
    ]
    rows = [
        make_reading(),
        make_reading(),
        make_reading(value=-1.0),
        make_reading(station=3),
    ]
    assert report(
        audits.dimension_key_audit, rows, stations=stations, countries=countries
    ) == [
        ("countries", "ES", 2, 2, 3),
        ("stations", "1", 2, 1, 2),
        ("stations", "2", 2, 2, 0),
    ]
