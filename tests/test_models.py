"""Test that models beat their baselines on held-out days and do not leak the target."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from airledger.models.profiles import cluster_profiles
from airledger.plans import predictions
from airledger.plans.views_sql import distance, with_views
from airledger.runtime import create_small_df
from airledger.schemas import DOUBLE, build_schema
from tests.compare import run_sql
from tests.made_up import (
    UG,
    timestamp_at,
    landing,
    make_reading,
    station,
    collect_tuples,
)

FIRST_HOUR = datetime(2023, 10, 12, tzinfo=UTC)
CUTOFF = datetime(2023, 11, 1, tzinfo=UTC)
END = datetime(2023, 12, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def town():
    """Generate 30 days of data for monitors 1-3 and co-located low-cost devices 11-13 with a positive humidity bias."""
    rng, rows, weather = random.Random(1), [], 0.0
    for hour in range(30 * 24):
        weather = 0.95 * weather + rng.gauss(0, 0.04)
        humidity = 65 + 25 * math.sin(hour / 7)
        smog = 0.8 * math.sin(2 * math.pi * hour / (12 * 24))
        for station_id in (1, 2, 3):
            pm10 = 45 * math.exp(smog + weather + rng.gauss(0, 0.1))
            measurements = [
                (station_id, "pm10", UG, pm10),
                (station_id, "pm25", UG, 0.6 * pm10 * rng.lognormvariate(0, 0.05)),
                (
                    station_id + 10,
                    "pm25",
                    UG,
                    0.6 * pm10 * (0.8 + humidity / 100) * rng.lognormvariate(0, 0.05),
                ),
                (station_id + 10, "relativehumidity", "%", humidity),
            ]
            rows += [
                make_reading(
                    timestamp_at(hour, FIRST_HOUR),
                    value,
                    location_id,
                    parameter=parameter,
                    units=units,
                    sensors_id=location_id * 10 + sensor_index,
                )
                for sensor_index, (location_id, parameter, units, value) in enumerate(
                    measurements
                )
            ]
    dirty_overrides = [{"value": value} for value in (None, -999.0, math.nan, 5000.0)]
    dirty_overrides += [
        {"datetime": "1970-01-01T00:00:00Z"},
        {"datetime": ""},
        {"location_id": None},
        {"units": None},
        {},
    ]
    rows += [row | rng.choice(dirty_overrides) for row in rng.sample(rows, 200)]
    stations = [
        station(station_id, 50.0 + station_id % 10 / 10, monitor=station_id < 10)
        for station_id in (1, 2, 3, 11, 12, 13)
    ]
    return rows, stations


def run_plan_to_pandas(plan, spark, data_dir):
    result_pdf = plan(spark, data_dir).toArrow().to_pandas()
    return result_pdf.sort_values(list(result_pdf.columns[:2]), ignore_index=True)


def query_scalar(sql, data_dir):
    return run_sql(with_views(sql), data_dir)[0][0].as_py()


def error(predicted, actual):
    return (predicted - actual).abs().mean()


def all_finite_non_negative(column):
    return bool((np.isfinite(column) & (column >= 0)).all())


_CONSECUTIVE_DAYS_SQL = """
    FROM v_complete_days a JOIN v_complete_days b USING (location_id, parameter)
    WHERE parameter = 'pm10' AND a.reading_date = b.reading_date + 1"""


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    result_pdf = run_plan_to_pandas(predictions.forecast_pm25, spark, sample_dir)
    sql = """
        SELECT [count(*), sum(a.value), sum(b.value)] FROM v_hourly a JOIN v_hourly b USING (location_id, parameter)
        WHERE parameter = 'pm25' AND a.hour_start = b.hour_start + INTERVAL 24 HOUR AND a.hour_start >= '2023-11-01'"""
    assert [
        len(result_pdf),
        result_pdf.observed.sum(),
        result_pdf.day_before.sum(),
    ] == pytest.approx(query_scalar(sql, sample_dir))
    assert all_finite_non_negative(result_pdf.predicted)
    assert error(result_pdf.predicted, result_pdf.observed) < 0.95 * error(
        result_pdf.day_before, result_pdf.observed
    )


def test_exceedance_probabilities_beat_base_rate_brier_score(spark, sample_dir):
    result_pdf = run_plan_to_pandas(
        predictions.predict_pm10_exceedance, spark, sample_dir
    )
    exceeded_sql = "(round(a.day_mean, 6) > 50)::INT"
    expected_counts = query_scalar(
        f"SELECT [count(*), sum({exceeded_sql})] {_CONSECUTIVE_DAYS_SQL} AND a.reading_date >= '2023-11-01'",
        sample_dir,
    )
    base_rate = query_scalar(
        f"SELECT avg({exceeded_sql}) {_CONSECUTIVE_DAYS_SQL} AND a.reading_date < '2023-11-01'",
        sample_dir,
    )
    assert [len(result_pdf), result_pdf.exceeded.sum()] == expected_counts
    assert result_pdf.probability.between(0, 1).all()
    assert ((result_pdf.probability - result_pdf.exceeded) ** 2).mean() < 0.7 * (
        (base_rate - result_pdf.exceeded) ** 2
    ).mean()


def test_calibration_halves_low_cost_device_mae(spark, sample_dir):
    result_pdf = run_plan_to_pandas(
        predictions.calibrate_low_cost_pm25, spark, sample_dir
    )
    sql = """
        SELECT count(*) FROM v_hourly JOIN v_positions USING (location_id)
        WHERE parameter = 'pm25' AND NOT is_monitor AND hour_start >= '2023-11-01'"""
    assert (
        len(result_pdf)
        == query_scalar(sql, sample_dir)
        > result_pdf.monitor_value.count()
        > 100
    )
    colocated_sql = f"""
        SELECT [count(*), sum(mean)] FROM (
            SELECT a.location_id, hour_start, avg(m.value) AS mean
            FROM v_hourly d JOIN v_hourly m USING (parameter, hour_start)
            JOIN v_positions a ON a.location_id = d.location_id AND NOT a.is_monitor
            JOIN v_positions b ON b.location_id = m.location_id AND b.is_monitor
            WHERE parameter = 'pm25' AND hour_start >= '2023-11-01'
                AND {distance("a.lat", "a.lon", "b.lat", "b.lon")} <= 1
            GROUP BY ALL)"""
    assert [
        result_pdf.monitor_value.count(),
        result_pdf.monitor_value.sum(),
    ] == pytest.approx(query_scalar(colocated_sql, sample_dir))
    assert all_finite_non_negative(result_pdf.corrected)
    assert error(result_pdf.corrected, result_pdf.monitor_value) < 0.5 * error(
        result_pdf.raw_value, result_pdf.monitor_value
    )


def test_pm25_imputation_from_pm10_halves_median_baseline_mae(spark, sample_dir):
    result_pdf = run_plan_to_pandas(
        predictions.estimate_missing_pm25, spark, sample_dir
    )
    median = query_scalar(
        "SELECT median(value) FROM v_hourly WHERE parameter = 'pm25' AND hour_start < '2023-11-01'",
        sample_dir,
    )
    sql = "SELECT count(*) FROM v_hourly WHERE parameter = 'pm10' AND hour_start >= '2023-11-01'"
    assert len(result_pdf) == query_scalar(sql, sample_dir)
    assert all_finite_non_negative(result_pdf.estimate)
    assert error(result_pdf.estimate, result_pdf.observed) < 0.5 * error(
        median, result_pdf.observed
    )


@pytest.mark.parametrize(
    ("plan", "column", "truth", "hidden", "until"),
    [
        (
            predictions.forecast_pm25,
            "predicted",
            "observed",
            {},
            timestamp_at(24, CUTOFF),
        ),
        (
            predictions.predict_pm10_exceedance,
            "probability",
            "exceeded",
            {},
            date(2023, 11, 2),
        ),
        (
            predictions.calibrate_low_cost_pm25,
            "corrected",
            "monitor_value",
            {"location_id": (1, 2, 3)},
            END,
        ),
        (
            predictions.estimate_missing_pm25,
            "estimate",
            "observed",
            {"parameter": ("pm25",)},
            END,
        ),
    ],
)
def test_predictions_correlate_with_target_without_leakage(
    spark, town, tmp_path, plan, column, truth, hidden, until
):
    def is_held_out_target(row):
        in_range = row["value"] is not None and 0 <= row["value"] <= 1000
        return (
            in_range
            and row["datetime"] >= "2023-11"
            and all(row[field] in values for field, values in hidden.items())
        )

    rows, stations = town
    perturbed_rows = [
        row | {"value": row["value"] / 3} if is_held_out_target(row) else row
        for row in rows
    ]
    original_pdf, perturbed_pdf = (
        run_plan_to_pandas(
            plan,
            spark,
            landing(tmp_path / dir_name, raw_readings=readings, api_stations=stations),
        )
        for dir_name, readings in (("honest", rows), ("tempted", perturbed_rows))
    )
    assert (
        all_finite_non_negative(original_pdf[column])
        and original_pdf[column].corr(original_pdf[truth].astype(float)) > 0.5
    )
    unaffected_mask = original_pdf.iloc[:, 1] < until
    assert original_pdf[column][unaffected_mask].nunique() > 1
    assert perturbed_pdf[column][unaffected_mask].tolist() == pytest.approx(
        original_pdf[column][unaffected_mask].tolist()
    )


def test_forecast_falls_back_to_baseline_without_training_data(spark, tmp_path):
    data_dir = landing(
        tmp_path,
        raw_readings=[
            make_reading(timestamp_at(hour, CUTOFF), 0.0 if hour else 8.0)
            for hour in (0, 24, 48)
        ],
    )
    assert run_plan_to_pandas(
        predictions.forecast_pm25, spark, data_dir
    ).predicted.tolist() == pytest.approx([8.0, 0.0])


def test_stations_with_same_diurnal_profile_share_a_cluster(spark, tmp_path):
    def simulate_value(station_id, hour):
        rush_hour = 6 * (station_id % 4)
        return (
            (1 + station_id)
            * (1 + 3 * (hour % 24 - rush_hour in (0, 1, 2)))
            * rng.uniform(0.95, 1.05)
        )

    rng = random.Random(2)
    rows = [
        make_reading(
            timestamp_at(hour),
            simulate_value(station_id, hour),
            station_id,
            parameter="no2",
        )
        for station_id in range(12)
        for hour in range(72)
    ]
    rows += [
        make_reading(timestamp_at(hour), 5.0, 20, parameter="no2") for hour in range(71)
    ]
    rows += [
        make_reading(timestamp_at(hour), 0.0, 21, parameter="no2") for hour in range(72)
    ]
    data_dir = landing(tmp_path, raw_readings=rows)
    stations_pdf = run_plan_to_pandas(
        predictions.cluster_station_profiles, spark, data_dir
    )

    assert stations_pdf.location_id.tolist() == list(range(12)) and set(
        stations_pdf.n_readings
    ) == {72}
    assert sorted(stations_pdf.cluster[:4]) == [0, 1, 2, 3]
    assert stations_pdf.cluster.tolist() == stations_pdf.cluster[:4].tolist() * 3
    medians = np.median(
        np.array([row["value"] for row in rows[: 12 * 72]]).reshape(12, 3, 24), axis=1
    )
    profiles = medians / medians.mean(axis=1, keepdims=True)
    centroids = np.tile(profiles.reshape(3, 4, 24).mean(axis=0), (3, 1))
    assert stations_pdf.distance.tolist() == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1).tolist()
    )


@pytest.mark.parametrize("peaks", [[1.0], [1.0, 1.0001, 1.01, 20.0]])
def test_each_distinct_profile_gets_a_cluster_despite_duplicates(spark, peaks):
    rows = [([peak] + [1.0] * 23,) for peak in [*peaks, *[1.0] * 200]]
    clustered_df = cluster_profiles(
        create_small_df(spark, rows, build_schema(profile=ArrayType(DOUBLE))), 4
    )
    assert collect_tuples(clustered_df.select("cluster").distinct()) == [
        (cluster,) for cluster in range(len(peaks))
    ]
    assert clustered_df.where("distance > 1e-9").isEmpty()


def test_injected_faults_rank_above_real_smog_day(spark, tmp_path):
    rng, rows = random.Random(3), []
    faults = {
        (11, 3): "stuck",
        (20, 6): "unexplained_level",
        (31, 9): "spike",
        (40, 12): "rejected_readings",
    }
    for day in range(20):
        weather = 4.0 if day == 15 else rng.lognormvariate(0, 0.3)
        for sensor_id in (
            station_id * 10 + sensor_index
            for station_id in range(1, 7)
            for sensor_index in (0, 1)
        ):
            local_factor = rng.lognormvariate(0, 0.05)
            for hour in range(24):
                value = 20 * weather * local_factor * rng.lognormvariate(0, 0.15)
                faulty_values = {
                    "stuck": 20.0,
                    "unexplained_level": value * 4,
                    "spike": value * (20 if hour == 9 else 1),
                }
                value = (faulty_values | {"rejected_readings": -999.0}).get(
                    faults.get((sensor_id, day)), value
                )
                sensor_fields = {
                    "sensors_id": sensor_id,
                    "parameter": ["no2", "pm10"][sensor_id % 2],
                }
                rows.append(
                    make_reading(
                        timestamp_at(24 * day + hour),
                        value,
                        sensor_id // 10,
                        **sensor_fields,
                    )
                )
    data_dir = landing(
        tmp_path,
        raw_readings=rows,
        api_stations=[
            station(station_id, 50 + station_id / 20) for station_id in range(1, 6)
        ],
    )
    ranked_pdf = (
        predictions.detect_faulty_sensors(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )

    assert (
        ranked_pdf["rank"].tolist() == list(range(1, 241))
        and ranked_pdf.fault_score.is_monotonic_decreasing
    )
    day_offsets = [(day - date(2023, 3, 15)).days for day in ranked_pdf.reading_date]
    assert (
        dict(zip(zip(ranked_pdf.sensors_id[:4], day_offsets), ranked_pdf.symptom))
        == faults
    )
    assert Counter(ranked_pdf.fault_score > 6)[True] == len(faults)
