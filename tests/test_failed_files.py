"""Tests for retrying failed files that were skipped when their month was committed."""

import os

import pytest

from airledger.jobs import measurements
from airledger.jobs.failed_files import retry_failed_files
from airledger.jobs.monitor_sync import sync_monitors
from airledger.operators.dimensions import flatten_stations
from airledger.sources.archive import CsvArchive
from airledger.storage.warehouse import Warehouse, month_part
from tests.made_up import (
    make_csv_text,
    truncate_file,
    make_landing_df,
    key,
    line,
    write_archive_file,
    station,
    collect_tuples,
)
from tests.test_load import stopping_at

SKIP_BROKEN_OPTIONS = measurements.LoadOptions(skip_broken=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def archive(tmp_path):
    return CsvArchive(str(tmp_path / "archive"))


@pytest.fixture
def monitors(spark):
    return spark.range(1, 2).toDF("location_id")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes the given values to an archive file and optionally truncates it."""

    def write_file(object_key, *values, broken=False):
        write_archive_file(
            tmp_path / "archive",
            object_key,
            make_csv_text(*[line(value=value) for value in values]),
        )
        if broken:
            truncate_file(tmp_path / "archive" / object_key)
        return tmp_path / "archive" / object_key

    return write_file


def test_retry_loads_repaired_files_once_and_reads_only_failed_files(
    warehouse, archive, monitors, deliver, monkeypatch
):
    valid_key = key(1, 1, "sound.csv.gz")
    deleted_key = key(1, 1, "gone.csv.gz")
    deliver(valid_key, 1)
    paths = {
        object_key: deliver(object_key, 0, broken=True)
        for object_key in (deleted_key, key(1, 1), key(1, 2), key(1, 3))
    }
    measurements.load_pending(warehouse, archive, monitors, options=SKIP_BROKEN_OPTIONS)
    before = warehouse.snapshot()

    paths[deleted_key].unlink()
    os.utime(deliver(key(1, 1), 2, 2, -1), (0, 0))
    deliver(key(1, 2), 3)
    deliver(valid_key, 9, broken=True)
    deliver(key(1, 1, "late.csv.gz"), 9)
    with stopping_at(monkeypatch, (2023, 2)):
        retry_failed_files(warehouse, archive, 2023)
    assert collect_tuples(retry_failed_files(warehouse, archive, 2023)) == [
        (1, 0, 1, 0),
        (2, 1, 0, 1),
        (3, 0, 1, 0),
    ]

    after = warehouse.snapshot()
    assert collect_tuples(after.measurements(), "src_month", "value") == [
        (1, 1.0),
        (1, 2.0),
        (1, 2.0),
        (2, 3.0),
    ]
    assert collect_tuples(after.read("failed_files"), "object_key") == [
        (deleted_key,),
        (key(1, 3),),
    ]
    assert after.parts[month_part((2023, 3))] == before.parts[month_part((2023, 3))]
    assert collect_tuples(after.commits(), "src_month", "listed_at") == collect_tuples(
        before.commits(), "src_month", "listed_at"
    )


def test_retry_skips_file_with_earlier_version_already_loaded(
    spark, warehouse, archive, monitors, deliver
):
    deliver(key(1, 1), 1)
    deliver(key(2, 1), 5)
    measurements.load_pending(warehouse, archive, monitors)
    deliver(key(1, 1), 2, broken=True)
    files = archive.find(monitors)
    with pytest.raises(measurements.CorruptFilesError):
        measurements.reload_stale(warehouse, archive, files, files)
    deliver(key(1, 1), 2)
    assert retry_failed_files(warehouse, archive, 2023).isEmpty()

    warehouse.replace(
        "stations",
        flatten_stations(
            make_landing_df(spark, "api_stations", [station(1), station(2)])
        ),
    )
    sync_monitors(warehouse, archive, 2023, skip_broken=True)
    assert retry_failed_files(warehouse, archive, 2023).isEmpty()
    assert collect_tuples(warehouse.measurements(), "value") == [(1.0,), (5.0,)]


def test_retry_is_noop_on_empty_warehouse(warehouse, archive):
    assert retry_failed_files(warehouse, archive, 2023).isEmpty()
