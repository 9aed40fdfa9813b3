"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.plans import live, live_sql
from airledger.plans.index import PLANS
from airledger.sources.archive import stream_csv_tree
from airledger.sources.landing import stream_raw
from airledger.streaming import appends, summaries
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    add_landing_file,
    timestamp_at,
    make_csv_text,
    key,
    landing,
    line,
    write_archive_file,
    make_reading,
    collect_tuples,
)

STREAMING_PLANS = [
    name for name, plan in PLANS.items() if plan.__module__ == live.__name__
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def piecemeal(spark, awkward_dir, tmp_path_factory):
    """Yield a future of each stream's output after three runs on interleaved thirds of the rows, with one batch replayed."""
    dimension_tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in ("api_stations", "api_countries")
    }
    rows = pq.read_table(f"{awkward_dir}/raw_readings.parquet").to_pylist()

    def run_incrementally(name: str, work_dir: Path):
        data_dir = landing(work_dir / "landing", **dimension_tables)
        for run_index in range(3):
            add_landing_file(Path(data_dir), "raw_readings", rows[run_index::3])
            result_df = PLANS[name](spark, data_dir, str(work_dir / "output"))
            if run_index == 1:
                delete_last_commit(work_dir / "output")
        return result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_PLANS
        }


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_stream_matches_batch_result_after_restarts_and_replays(
    piecemeal, awkward_dir, name
):
    assert_same_rows(
        piecemeal[name].result(), run_sql(getattr(live_sql, name.upper()), awkward_dir)
    )


def make_stream_feeder(spark, tmp_path, build_stream):
    def feed(*rows):
        add_landing_file(tmp_path, "raw_readings", rows)
        return build_stream(
            stream_raw(spark, str(tmp_path)), str(tmp_path / "output")
        ).catch_up()

    return feed


def test_late_breach_merges_two_alerts_across_month_boundary(spark, tmp_path):
    start = datetime(2023, 3, 31, 20, tzinfo=UTC)
    feed = make_stream_feeder(spark, tmp_path, summaries.threshold_alerts)

    def feed_breaches(*hours):
        alerts_df = feed(
            *[
                make_reading(timestamp_at(hour, start), 101.0 + hour, parameter="pm10")
                for hour in hours
            ]
        )
        return collect_tuples(
            alerts_df, "first_time", "last_time", "n_breaches", "peak_value"
        )

    assert feed_breaches(0, 2, 6, 8, 20) == [
        (start, timestamp_at(2, start), 2, 103.0),
        (timestamp_at(6, start), timestamp_at(8, start), 2, 109.0),
    ]
    assert feed_breaches(4) == [(start, timestamp_at(8, start), 5, 109.0)]


def test_higher_pm10_in_later_batch_retracts_inconsistency_flag(spark, tmp_path):
    feed = make_stream_feeder(spark, tmp_path, summaries.pm_consistency)
    assert collect_tuples(
        feed(make_reading(value=30.0), make_reading(value=20.0, parameter="pm10")),
        "pm25",
        "pm10",
    ) == [(30.0, 20.0)]
    assert feed(make_reading(value=30.0, parameter="pm10")).isEmpty()


def test_late_readings_are_routed_to_side_output(spark, tmp_path):
    deadline = timestamp_at(72)
    hourly_df = make_stream_feeder(spark, tmp_path, summaries.hourly_means)(
        make_reading(value=1.0, delivered_at=deadline),
        make_reading(value=2.0, delivered_at=deadline + timedelta(seconds=1)),
    )
    assert collect_tuples(hourly_df, "n_readings", "mean_value") == [(1, 1.0)]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "output" / "late")), "value"
    ) == [(2.0,)]


def test_table_rejects_stream_restarted_without_checkpoint(spark, tmp_path):
    feed = make_stream_feeder(spark, tmp_path, summaries.latest_per_sensor)
    feed(make_reading())
    (tmp_path / "output" / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(RuntimeError, match="restore its checkpoint"):
        feed(make_reading(timestamp_at(1)))
    (tmp_path / "lost").rename(tmp_path / "output" / "checkpoint")
    assert collect_tuples(feed(), "n_readings") == [(2,)]


def test_hourly_means_reads_each_batch_once(spark, tmp_path):
    for _ in range(2):
        add_landing_file(
            tmp_path,
            "raw_readings",
            [
                make_reading(),
                make_reading(delivered_at=timestamp_at(99)),
                make_reading(delivered_at=timestamp_at(99)),
            ],
        )
        query = summaries.hourly_means(
            stream_raw(spark, str(tmp_path)), str(tmp_path / "output")
        ).follow("1 second")
        query.processAllAvailable()
        query.stop()
        assert sum(progress["numInputRows"] for progress in query.recentProgress) == 3
    assert spark.read.parquet(str(tmp_path / "output" / "late")).count() == 4


def test_redelivered_file_appends_only_revised_values(spark, tmp_path):
    feed = make_stream_feeder(spark, tmp_path, appends.without_repeats)
    feed(make_reading(), make_reading())
    assert collect_tuples(
        feed(make_reading("2023-03-15T01:00:00+01:00"), make_reading(value=11.0)),
        "value",
    ) == [(10.0,), (11.0,)]


def test_extreme_timestamps_do_not_fail_stream(spark, tmp_path):
    extreme_readings = [
        make_reading("0001-01-01T00:00:00+01:00"),
        make_reading("9999-12-31T23:00:00-06:00"),
    ]
    for name, build_stream in (
        ("unique", appends.without_repeats),
        ("pm", summaries.pm_consistency),
    ):
        feed = make_stream_feeder(spark, tmp_path / name, build_stream)
        feed(*extreme_readings)
        assert (
            feed(
                *[row | {"parameter": "pm10", "value": 1.0} for row in extreme_readings]
            ).count()
            == {"unique": 4, "pm": 2}[name]
        )


def test_running_stream_processes_new_files_on_arrival(spark, tmp_path):
    add_landing_file(tmp_path, "raw_readings", [make_reading(timestamp_at(5), 5.0)])
    table = summaries.latest_per_sensor(
        stream_raw(spark, str(tmp_path)), str(tmp_path / "output")
    )
    query = table.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        add_landing_file(tmp_path, "raw_readings", [make_reading(timestamp_at(1), 1.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(table.read(), "value", "n_readings") == [(5.0, 2)]


def test_csv_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    def ingest():
        raw_df = stream_csv_tree(spark, str(tmp_path / "drop"))
        monitors_df = spark.range(1, 2).toDF("location_id")
        return collect_tuples(
            appends.ingest(raw_df, monitors_df, str(tmp_path / "output")).catch_up(),
            "src_month",
            "value",
        )

    write_archive_file(
        tmp_path / "drop", key(1, 2), make_csv_text(line(value=1), line(value=-1))
    )
    write_archive_file(tmp_path / "drop", key(2, 2), make_csv_text(line(value=2)))
    assert ingest() == [(2, 1.0)]
    write_archive_file(tmp_path / "drop", key(1, 1), make_csv_text(line(value=3)))
    os.utime(tmp_path / "drop" / key(1, 1), (timestamp_at(0).timestamp(),) * 2)
    assert ingest() == [(1, 3.0), (2, 1.0)]


def test_failed_batch_raises_streaming_query_exception(spark, tmp_path):
    add_landing_file(tmp_path, "raw_readings", [make_reading()])
    table = summaries.pm_consistency(
        stream_raw(spark, str(tmp_path)), str(tmp_path / "output"), grain="fortnight"
    )
    with pytest.raises(StreamingQueryException, match="unknown period"):
        table.catch_up()
