"""Test hourly validation, daily summaries, compaction, tiered rollups and reading history against hand-computed rows."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.jobs.daily_summary import DailySummary
from airledger.jobs.reading_history import ReadingHistory, is_current_at
from airledger.operators.cleaning import clean
from airledger.operators.validated import validated_hours
from airledger.schemas import MEASUREMENT_SCHEMA
from airledger.storage.appended_months import MonthlyAppendStore
from airledger.storage.tiered_readings import TieredReadingStore
from tests.compare import assert_same_rows
from tests.made_up import timestamp_at, make_landing_df, make_reading, collect_tuples


def stop(*_):
    raise InterruptedError


def test_validated_hours_flags_six_constant_hours_as_stuck_and_keeps_latest_delivery(
    spark,
):
    rows = [make_reading(timestamp_at(hour), 7.0, 1) for hour in range(6)]
    rows += [make_reading(timestamp_at(hour), 7.0, 2) for hour in (0, 1, 2, 3, 4, 6)]
    rows += [
        make_reading(timestamp_at(0), 90.0, 3),
        make_reading(timestamp_at(0), 90.0, 3),
        make_reading(timestamp_at(0), 10.0, 3, delivered_at=timestamp_at(99)),
    ]
    rows += [
        make_reading(timestamp_at(0.5), 20.0, 3),
        make_reading(timestamp_at(0), 0.045, 3, sensors_id=31, units="mg/m³"),
    ]
    rows += [
        make_reading(timestamp_at(0), 5.0, 4, units="ppb"),
        make_reading(timestamp_at(0), 5.0, 4, sensors_id=None),
    ]
    hourly_df = validated_hours(make_landing_df(spark, "raw_readings", rows))
    actual = collect_tuples(
        hourly_df, "location_id", "mean_ugm3", "n_used", "n_stuck", "n_superseded"
    )
    assert actual == [(1, None, 0, 1, 0)] * 6 + [(2, 7.0, 1, 0, 0)] * 6 + [
        (3, 30.0, 3, 0, 2)
    ]


def test_correction_lowers_daily_max_when_interrupted_refresh_is_retried(
    spark, tmp_path, monkeypatch
):
    initial_readings = [
        make_reading(timestamp_at(0), 10.0),
        make_reading(timestamp_at(1), 90.0),
        make_reading(timestamp_at(24 * 40), 5.0),
    ]
    late_readings = [
        make_reading(timestamp_at(1), 20.0, delivered_at=timestamp_at(99))
    ] * 2 + [make_reading(timestamp_at(24), 3.0), make_reading(timestamp_at(2), -1.0)]
    late_readings = make_landing_df(spark, "raw_readings", late_readings)
    summary = DailySummary(spark, str(tmp_path))
    summary.start(make_landing_df(spark, "raw_readings", initial_readings))
    april_files = set(tmp_path.glob("*/current/part=2023-04-01/*/part-*"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("airledger.jobs.daily_summary.lookup", stop)
        summary.refresh(late_readings, "stopped")
    summary.refresh(late_readings, "again")
    assert collect_tuples(summary.read("again").drop("location_id", "parameter")) == [
        (date(2023, 3, 15), 2, 15.0, 20.0, 50.0, 2),
        (date(2023, 3, 16), 1, 3.0, 3.0, None, 1),
        (date(2023, 4, 24), 1, 5.0, 5.0, 5.0, 0),
    ]
    assert april_files and april_files == set(
        tmp_path.glob("*/current/part=2023-04-01/*/part-*")
    )


@pytest.fixture
def measurements(spark):
    rows = [
        make_reading(timestamp_at(hour), 1.0, location_id)
        for hour in range(0, 72, 6)
        for location_id in (3, 1, 2)
    ]
    return clean(
        make_landing_df(
            spark, "raw_readings", rows + [make_reading("never", location_id=None)] * 3
        )
    )


def test_compaction_preserves_rows_and_writes_sorted_size_limited_files(
    spark, tmp_path, measurements
):
    store = MonthlyAppendStore(spark, str(tmp_path))
    store.append(measurements)
    assert len(list(tmp_path.rglob("part-*"))) == 3
    assert collect_tuples(store.compact(file_rows=10)) == [(2023, 3, 3)]
    assert_same_rows(store.read(), measurements.select(*MEASUREMENT_SCHEMA.names))
    file_tables = [
        pq.read_table(path, columns=["location_id", "datetime"])
        for path in sorted(tmp_path.rglob("part-*"))
    ]
    assert 4 <= len(file_tables) <= 8 and max(map(len, file_tables)) <= 10
    sort_keys = [
        (row["location_id"] or 0, str(row["datetime"]))
        for table in file_tables
        for row in table.to_pylist()
    ]
    assert len(sort_keys) == 39 and all(
        prev_key <= next_key for prev_key, next_key in pairwise(sort_keys)
    )
    assert store.compact().isEmpty() and not store.retired()


def test_compaction_is_atomic_and_retains_files_from_previous_runs(
    spark, tmp_path, measurements, monkeypatch
):
    MonthlyAppendStore(spark, str(tmp_path)).append(measurements)
    appended_files = set(tmp_path.rglob("part-*"))
    store = MonthlyAppendStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("airledger.storage.appended_months.publish", stop)
        store.compact()
    assert len(store.read().inputFiles()) == 3
    store.compact()
    assert len(store.read().inputFiles()) == 1 and store.read().count() == 39
    assert len(store.retired()) == 1 and all(path.exists() for path in appended_files)


def collect_tier_rows(store):
    return collect_tuples(
        store.read(),
        "datetime",
        "tier",
        "n_readings",
        "total",
        "min_value",
        "max_value",
    )


def test_rollup_merges_late_reading_and_retains_files_from_previous_runs(
    spark, tmp_path
):
    for value in (1.0, 5.0):
        store = TieredReadingStore(spark, str(tmp_path))
        store.append(
            clean(
                make_landing_df(
                    spark,
                    "raw_readings",
                    [make_reading(timestamp_at(value), value, units=None)],
                )
            )
        )
        superseded_paths = store.age(date(2024, 1, 1), date(2023, 1, 1))
    assert collect_tier_rows(store) == [(timestamp_at(0), "daily", 2, 6.0, 1.0, 5.0)]
    assert (
        len(superseded_paths) == 1
        and spark.read.parquet(*superseded_paths).first()["total"] == 1.0
    )


def test_history_assigns_validity_periods_to_out_of_order_versions(spark, tmp_path):
    history = ReadingHistory(spark, str(tmp_path))
    for batch in ([(30, 1.0), (30, 2.0), (90, 2.0)], [(60, 7.0), (30, 2.0)]):
        history.record(
            make_landing_df(
                spark,
                "raw_readings",
                [
                    make_reading(value=v, delivered_at=timestamp_at(hour))
                    for hour, v in batch
                ],
            )
        )
    expected_periods = [
        (timestamp_at(30), timestamp_at(60), 2.0),
        (timestamp_at(60), timestamp_at(90), 7.0),
        (timestamp_at(90), None, 2.0),
    ]
    assert (
        collect_tuples(history.read(), "valid_from", "valid_to", "value")
        == expected_periods
    )
    assert collect_tuples(
        history.read().filter(is_current_at(F.lit(timestamp_at(60)))), "value"
    ) == [(7.0,)]

    log_entries = [
        {
            "entry_id": hour,
            "src_year": 2023,
            "src_month": 3,
            "logged_at": timestamp_at(hour),
        }
        for hour in (29, 30, 89)
    ]
    reports_df = (
        make_landing_df(spark, "load_log", log_entries)
        .drop("state")
        .toDF("entry_id", "year", "month", "known_at")
    )
    assert collect_tuples(
        history.station_means(reports_df).drop("location_id", "parameter")
    ) == [
        (29, 0, None, 1, 2.0, 0),
        (30, 1, 2.0, 1, 2.0, 0),
        (89, 1, 7.0, 1, 2.0, 1),
    ]
