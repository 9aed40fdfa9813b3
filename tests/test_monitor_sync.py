"""Test that syncing finished months with the current monitor list is idempotent and resumable."""

import pytest

from airledger.jobs import measurements
from airledger.jobs.monitor_sync import sync_monitors
from airledger.operators.dimensions import monitor_ids, flatten_stations
from airledger.schemas import PARTITIONED_MEASUREMENT_SCHEMA
from airledger.sources.archive import CsvArchive
from airledger.storage.warehouse import Warehouse
from tests.made_up import (
    make_csv_text,
    make_landing_df,
    key,
    line,
    write_archive_file,
    station,
    collect_tuples,
)
from tests.test_load import stopping_at


def write_station_catalogue(warehouse, *monitor_flags):
    records = [
        station(station_id, monitor=is_monitor)
        for station_id, is_monitor in monitor_flags
    ]
    return warehouse.replace(
        "stations",
        flatten_stations(make_landing_df(warehouse.spark, "api_stations", records)),
    )


@pytest.fixture
def archive(tmp_path):
    """Build an archive where every line has station ID 9 and each valid line's value is its folder's station ID."""
    for station_id, month in [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 4),
        (4, 1),
        (5, 1),
    ]:
        write_archive_file(
            tmp_path / "archive",
            key(station_id, month),
            make_csv_text(line(9, station_id), line(9, -1)),
        )
    return CsvArchive(str(tmp_path / "archive"))


@pytest.fixture
def warehouse(spark, tmp_path, archive):
    """Load stations 1, 2 and 4, then update the catalogue: 2 is no longer a monitor, 3 becomes one and 4 is missing."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    stations_df = write_station_catalogue(
        warehouse, (1, True), (2, True), (3, False), (4, True)
    )
    measurements.load_pending(warehouse, archive, monitor_ids(stations_df), 2023)
    write_station_catalogue(
        warehouse,
        (1, False),
        (1, True),
        (2, False),
        (2, None),
        (3, True),
        (3, True),
        (5, False),
    )
    return warehouse


def values(df):
    return collect_tuples(df, "src_month", "value")


EXPECTED_SYNCED_ROWS = [(1, 1.0), (1, 3.0), (1, 4.0), (2, 1.0), (2, 3.0), (3, 1.0)]


def test_sync_reads_only_added_folders_and_retains_withdrawn_rows(
    warehouse, archive, tmp_path
):
    write_archive_file(
        tmp_path / "archive", key(1, 1, "late.csv.gz"), make_csv_text(line(value=77))
    )
    march_files = warehouse.snapshot().month_rows([(2023, 3)]).inputFiles()
    assert collect_tuples(sync_monitors(warehouse, archive, 2023).drop("src_year")) == [
        *[(1, month, "kept", 1, 1) for month in (1, 2, 3)],
        *[(2, month, "withdrawn", 1, 0) for month in (1, 2)],
        *[(3, month, "added", 0, 1) for month in (1, 2)],
        (4, 1, "kept", 1, 1),
    ]
    assert values(warehouse.measurements()) == EXPECTED_SYNCED_ROWS
    assert warehouse.snapshot().month_rows([(2023, 3)]).inputFiles() == march_files
    withdrawn_df = warehouse.read("withdrawn")
    assert withdrawn_df.columns == PARTITIONED_MEASUREMENT_SCHEMA.names and values(
        withdrawn_df
    ) == [(1, 2.0), (2, 2.0)]
    monitors_df = monitor_ids(warehouse.read("stations"))
    assert collect_tuples(
        measurements.count_late_rows(warehouse, archive, monitors_df, 2023)
    ) == [(1, 1)]

    parts_before = warehouse.snapshot().parts
    assert set(
        collect_tuples(
            sync_monitors(warehouse, archive), "change", "rows_before", "rows_after"
        )
    ) == {("kept", 1, 1)}
    assert warehouse.snapshot().parts == parts_before


def test_interrupted_sync_is_atomic_per_month_and_resumable(
    warehouse, archive, monkeypatch
):
    with stopping_at(monkeypatch, (2023, 2)):
        sync_monitors(warehouse, archive, 2023)
    assert values(warehouse.measurements()) == [
        *EXPECTED_SYNCED_ROWS[:3],
        (2, 1.0),
        (2, 2.0),
        (3, 1.0),
    ]
    assert values(warehouse.read("withdrawn")) == [(1, 2.0)]

    write_station_catalogue(warehouse, (1, False), (2, True), (3, True))
    sync_monitors(warehouse, archive, 2023)
    assert values(warehouse.measurements()) == [
        (1, 2.0),
        (1, 3.0),
        (1, 4.0),
        (2, 2.0),
        (2, 3.0),
    ]
    assert values(warehouse.read("withdrawn")) == [(1, 1.0), (2, 1.0), (3, 1.0)]
