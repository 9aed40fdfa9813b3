"""Tests for the monthly load, recovery from interrupted runs, and enrichment."""

from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from airledger.jobs import enriched_months, etl, exports, measurements
from airledger.operators.cleaning import clean
from airledger.operators.dimensions import (
    build_country_rows,
    monitor_ids,
    flatten_stations,
)
from airledger.operators.enrichment import enrich
from airledger.plans import loading, steps
from airledger.schemas import ENRICHED_READING_SCHEMA
from airledger.sources.archive import CsvArchive, TableArchive
from airledger.storage.twins import ConcurrentWriteError
from airledger.storage.warehouse import Warehouse, month_part
from tests.made_up import (
    START,
    make_csv_text,
    truncate_file,
    make_landing_df,
    key,
    landing,
    line,
    write_archive_file,
    make_reading,
    station,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stations(spark):
    us_station = station(3, country={"id": 2, "code": "US"})
    return flatten_stations(
        make_landing_df(
            spark,
            "api_stations",
            [station(1), station(2, monitor=False), us_station, station(2**32 + 4)],
        )
    )


@pytest.fixture
def countries(spark):
    return build_country_rows(
        make_landing_df(
            spark,
            "api_countries",
            [{"id": 1, "code": "ES", "name": "Spain"}, {"id": 2, "code": "US"}],
        )
    )


def months(spark, *rows):
    """Build a ``TableArchive`` from readings given as (year, month, value) tuples."""
    readings = [
        make_reading(value=value, src_year=year, src_month=month)
        for year, month, value in rows
    ]
    return TableArchive(make_landing_df(spark, "raw_readings", readings))


def busy(report_df):
    return [
        row
        for row in collect_tuples(report_df, "src_month", "action", "n_rows")
        if row[1] != "no_input"
    ]


def list_data_files(warehouse, tmp_path):
    return set((tmp_path / "warehouse" / "measurements").rglob("part-*"))


@contextmanager
def stopping_at(monkeypatch, stop):
    """Raise ``InterruptedError`` just before month ``stop`` is committed, and expect the block to fail with it."""
    original_commit = Warehouse.commit_month

    def failing_commit(self, change, month, *args):
        if month == stop:
            raise InterruptedError
        original_commit(self, change, month, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "commit_month", failing_commit)
        yield


def test_months_load_once_and_stay_pending_until_files_arrive(
    warehouse, stations, tmp_path
):
    root = tmp_path / "archive"
    monitors_df = monitor_ids(stations)
    write_archive_file(
        root,
        key(1, 1),
        make_csv_text(
            line(),
            line("x"),
            line(2, 3.0, "2023-01-01T00:30:00+01:00"),
            line(value="n/a"),
        ),
    )
    write_archive_file(root, key(1, 1, "b.csv.gz"), make_csv_text(line()))
    write_archive_file(root, key(1, 2), make_csv_text(line(value=-1)))
    write_archive_file(root, key(1, 3), make_csv_text())
    write_archive_file(root, key(2, 4), make_csv_text(line()))
    write_archive_file(root, key(1, 5, year=2022), make_csv_text(line()))
    archive = CsvArchive(str(root))

    report_df = measurements.load_year(warehouse, archive, monitors_df, 2023)
    assert busy(report_df) == [(1, "loaded", 4), (2, "loaded", 0), (3, "loaded", 0)]
    assert set(collect_tuples(report_df, "run_total")) == {(4,)}
    stored_rows = collect_tuples(
        warehouse.measurements(2023), "location_id", "month_of_year", "src_month"
    )
    assert stored_rows == [(1, 1, 1), (1, 1, 1), (2, 12, 1), (None, 1, 1)]

    files_before = list_data_files(warehouse, tmp_path)
    for month in (1, 2, 3, 4):
        write_archive_file(
            root, key(1, month, "late.csv.gz"), make_csv_text(line(), line(value=-1))
        )
    report_df = measurements.load_year(warehouse, archive, monitors_df, 2023)
    assert busy(report_df) == [
        (1, "skipped", 0),
        (2, "skipped", 0),
        (3, "skipped", 0),
        (4, "loaded", 1),
    ]
    assert files_before < list_data_files(warehouse, tmp_path)
    assert collect_tuples(
        measurements.count_late_rows(warehouse, archive, monitors_df, 2023)
    ) == [(1, 1), (2, 1), (3, 1)]

    april_files = {
        path
        for path in list_data_files(warehouse, tmp_path)
        if "src_month=4" in path.parts
    }
    listed_at = datetime.now(UTC)
    files = archive.find(monitors_df)
    reload_report_df = measurements.reload_stale(
        warehouse, archive, files, files, listed_at=listed_at
    )
    assert collect_tuples(reload_report_df, "src_month", "n_new_files", "n_rows") == [
        (1, 1, 5),
        (2, 1, 1),
        (3, 1, 1),
    ]
    assert april_files and april_files < list_data_files(warehouse, tmp_path)
    assert measurements.reload_stale(warehouse, archive, files, files).isEmpty()


def test_uncommitted_files_are_never_read_and_are_replaced_on_rerun(
    spark, warehouse, stations, monkeypatch, tmp_path
):
    with stopping_at(monkeypatch, (2023, 3)):
        archive = months(spark, *[(2023, month, 1.0) for month in (1, 2, 3, 4)])
        measurements.load_year(warehouse, archive, monitor_ids(stations), 2023)
    assert len(list_data_files(warehouse, tmp_path)) == 4
    assert collect_tuples(warehouse.measurements(2023), "src_month") == [(1,), (2,)]

    archive = months(spark, (2023, 1, 2.0), (2023, 3, 2.0), (2023, 4, -1.0))
    report_df = measurements.load_year(warehouse, archive, monitor_ids(stations), 2023)
    assert busy(report_df) == [
        (1, "skipped", 0),
        (2, "skipped", 0),
        (3, "loaded", 1),
        (4, "loaded", 0),
    ]
    assert collect_tuples(warehouse.read("measurements"), "src_month", "value") == [
        (1, 1.0),
        (2, 1.0),
        (3, 2.0),
    ]


def test_interrupted_load_resumes_after_last_committed_month(
    spark, warehouse, stations
):
    raw_df = months(
        spark, *[(2023, month, float(month)) for month in range(1, 13)]
    ).rows
    months_read = []

    class FlakyArchive(TableArchive):
        broken = True

        def read(self, manifest, requested_months):
            months_read.extend(month for _, month in requested_months)
            if self.broken and (2023, 7) in requested_months:
                raise InterruptedError
            return super().read(manifest, requested_months)

    with pytest.raises(InterruptedError):
        per_month_options = measurements.LoadOptions(pass_bytes=0)
        measurements.load_year(
            warehouse,
            FlakyArchive(raw_df),
            monitor_ids(stations),
            2023,
            options=per_month_options,
        )
    assert warehouse.finished_months() == {(2023, month) for month in range(1, 7)}

    FlakyArchive.broken = False
    months_read.clear()
    measurements.load_year(warehouse, FlakyArchive(raw_df), monitor_ids(stations), 2023)
    assert sorted(months_read) == list(range(7, 13))
    assert collect_tuples(warehouse.measurements(2023), "src_month", "value") == [
        (month, month) for month in range(1, 13)
    ]


@pytest.mark.parametrize("n_months", [1, 12])
def test_source_table_is_scanned_twice_regardless_of_month_count(
    spark, warehouse, stations, n_months
):
    raw_df = months(spark, *[(2023, i % n_months + 1, 1.0) for i in range(12)]).rows
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    archive = TableArchive(raw_df.mapInArrow(count_rows, raw_df.schema))
    loaded_months = measurements.load_pending(warehouse, archive, monitor_ids(stations))
    assert len(loaded_months) == n_months and rows_scanned.value == 2 * 12
    commits = collect_tuples(
        warehouse.load_log().filter("state = 'committed'"), "logged_at", "src_month"
    )
    assert [month for _, month in commits] == list(range(1, n_months + 1)) and len(
        dict(commits)
    ) == n_months


def test_load_reports_all_corrupt_files_and_commits_unaffected_months(
    warehouse, stations, tmp_path
):
    root = tmp_path / "archive"
    monitors_df = monitor_ids(stations)
    corrupt_keys = [key(1, 1), key(1, 3), key(3, 1)]
    for object_key in [*corrupt_keys, key(1, 1, "sound.csv.gz"), key(1, 2), key(1, 4)]:
        write_archive_file(root, object_key, make_csv_text(line()))
    for object_key in corrupt_keys:
        truncate_file(root / object_key)
    archive = CsvArchive(str(root))
    per_month_options = measurements.LoadOptions(pass_bytes=1)
    with pytest.raises(
        measurements.CorruptFilesError, match="2023-01, 2023-03 not stored"
    ):
        measurements.load_pending(
            warehouse, archive, monitors_df, options=per_month_options
        )
    assert warehouse.finished_months() == {(2023, 2), (2023, 4)}
    assert collect_tuples(warehouse.read("failed_files"), "object_key") == [
        (object_key,) for object_key in corrupt_keys
    ]

    skip_broken_options = measurements.LoadOptions(skip_broken=True)
    assert measurements.load_pending(
        warehouse, archive, monitors_df, options=skip_broken_options
    ) == {(2023, 1): 1, (2023, 3): 0}
    write_archive_file(root, key(1, 3), make_csv_text(line()))
    truncate_file(root / key(1, 2))
    files = archive.find(monitors_df)
    with pytest.raises(measurements.CorruptFilesError, match="2023-02 not stored"):
        measurements.reload_stale(warehouse, archive, files, files)
    assert collect_tuples(warehouse.measurements(), "src_month") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_tuples(
        warehouse.read("failed_files"), "src_month", "src_location_id"
    ) == [(1, 1), (1, 3), (2, 1)]


def test_reload_interrupted_at_commit_leaves_month_intact(
    warehouse, stations, tmp_path, monkeypatch
):
    archive = CsvArchive(str(tmp_path / "archive"))
    monitors_df = monitor_ids(stations)

    def write_source_files(*values):
        for month in (1, 2):
            write_archive_file(
                tmp_path / "archive",
                key(1, month),
                make_csv_text(*[line(value=value) for value in values]),
            )

    write_source_files(1, 2)
    measurements.load_pending(warehouse, archive, monitors_df)
    pre_reload_df = warehouse.measurements()
    write_source_files(3)
    files = archive.find(monitors_df)
    with stopping_at(monkeypatch, (2023, 2)):
        measurements.reload_stale(warehouse, archive, files, files)
    assert collect_tuples(warehouse.measurements(), "src_month", "value") == [
        (1, 3.0),
        (2, 1.0),
        (2, 2.0),
    ]
    assert collect_tuples(
        measurements.reload_stale(warehouse, archive, files, files),
        "src_month",
        "n_rows",
    ) == [(2, 1)]
    assert (
        collect_tuples(warehouse.measurements(), "value") == [(3.0,), (3.0,)]
        and pre_reload_df.count() == 4
    )


def test_enrichment_from_stale_snapshot_conflicts_only_for_same_year(
    spark, warehouse, stations, countries
):
    enriched_df = enrich(clean(months(spark, (2023, 1, 2.0)).rows), stations, countries)
    stale_snapshot = warehouse.snapshot()
    warehouse.replace_enriched(2023, enriched_df)
    warehouse.replace_enriched(2022, enriched_df, stale_snapshot)
    with pytest.raises(ConcurrentWriteError):
        warehouse.replace_enriched(2023, enriched_df.limit(0), stale_snapshot)
    assert collect_tuples(warehouse.enriched(), "src_year") == [(2022,), (2023,)]


def test_rerun_reports_no_loaded_rows(spark, tmp_path):
    data_dir = landing(
        tmp_path / "landing",
        raw_readings=[make_reading(), make_reading(value=-1.0)],
        api_stations=[station(1)],
    )
    output_dir = str(tmp_path / "warehouse")
    assert [
        collect_tuples(steps.valid_rows_total(spark, data_dir, output_dir))
        for _ in range(2)
    ] == [[(1,)], [(0,)]]
    assert collect_tuples(steps.valid_rows_by_month(spark, data_dir, output_dir)) == [
        (month, 0) for month in range(1, 13)
    ]


def test_readings_with_null_month_are_stored_and_enriched(spark, tmp_path):
    rows = [
        make_reading(value=1.0),
        make_reading(value=2.0, src_month=None),
        make_reading(value=3.0, src_year=None),
    ]
    data_dir = landing(tmp_path, raw_readings=rows, api_stations=[station(1)])
    assert collect_tuples(
        loading.enrich_measurements(spark, data_dir), "value", "country_code"
    ) == [(1.0, "ES"), (2.0, "ES")]


def test_failed_enrichment_leaves_previous_version_readable(
    spark, warehouse, stations, countries
):
    warehouse.replace("stations", stations)
    warehouse.replace("countries", countries)
    etl.backfill(warehouse, months(spark, (2023, 1, 2.0), (2023, 2, 3.0)))
    for factor in (1, 10, 100):
        stored_df = warehouse.enriched(2023)
        failing_df = stored_df.withColumn(
            "value",
            F.when(F.col("src_month") == 2, F.raise_error("disk full")).otherwise(0.0),
        )
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace_enriched(2023, failing_df)
        assert collect_tuples(warehouse.enriched(2023), "value") == [
            (2.0 * factor,),
            (3.0 * factor,),
        ]
        assert (
            warehouse.replace_enriched(
                2023, stored_df.withColumn("value", F.col("value") * 10)
            )
            == 2
        )


def test_verify_detects_missing_rows_and_uncommitted_months(
    spark, warehouse, stations, monkeypatch
):
    archive = months(
        spark,
        (2023, 1, 1.0),
        (2023, 2, 1.0),
        (2023, 2, 2.0),
        (2023, 3, -1.0),
        (2023, 4, 1.0),
    )
    with stopping_at(monkeypatch, (2023, 4)):
        measurements.load_pending(warehouse, archive, monitor_ids(stations))
    log_entries = [
        {"src_year": 2023, "src_month": month, "state": "committed", "logged_at": START}
        for month in (1, 5)
    ]
    warehouse.import_log(make_landing_df(spark, "load_log", log_entries))
    february_dir = warehouse.snapshot().folder(month_part((2023, 2)))
    clean(archive.rows).select("value").limit(1).write.mode("overwrite").parquet(
        february_dir
    )
    assert collect_tuples(
        measurements.verify_months(warehouse),
        "src_month",
        "logged_rows",
        "stored_rows",
        "status",
    ) == [
        (1, 1, 1, "ok"),
        (2, 2, 1, "differs"),
        (3, 0, 0, "ok"),
        (4, None, 0, "unfinished"),
        (5, None, 0, "not_counted"),
    ]


def test_enrich_year_overwrites_only_the_target_year(
    spark, warehouse, stations, countries
):
    warehouse.replace("stations", stations)
    warehouse.replace("countries", countries)
    etl.backfill(
        warehouse, months(spark, (2022, 12, 1.0), (2023, 1, 2.0), (2023, 2, 3.0))
    )

    warehouse.replace("stations", stations.filter("location_id != 1"))
    assert enriched_months.enrich_year(warehouse, 2023) == 2
    with pytest.raises(enriched_months.YearNotLoaded):
        enriched_months.enrich_year(warehouse, 2024)
    assert collect_tuples(
        warehouse.enriched(), "src_year", "value", "country_name"
    ) == [
        (2022, 1.0, "Spain"),
        (2023, 2.0, None),
        (2023, 3.0, None),
    ]


def test_enrich_keeps_unmatched_readings_and_fans_out_on_duplicate_join_keys(
    spark, stations, countries
):
    raw_df = make_landing_df(
        spark,
        "raw_readings",
        [make_reading(location_id=location_id) for location_id in (1, 2, 3, 4, None)],
    )
    readings_df = clean(raw_df).withColumn(
        "location_id", raw_df["location_id"].cast("int")
    )
    enriched_df = enrich(
        readings_df, stations.union(stations.filter("location_id = 2")), countries
    )
    assert collect_tuples(
        enriched_df, "location_id", "country_code", "is_monitor", "country_name"
    ) == [
        (1, "ES", True, "Spain"),
        (2, "ES", False, "Spain"),
        (2, "ES", False, "Spain"),
        (3, "US", True, None),
        (4, None, None, None),
        (None, None, None, None),
    ]


def test_republishing_overwrites_all_partitions(spark, stations, countries, tmp_path):
    def publish(*rows):
        enriched_df = enrich(
            clean(make_landing_df(spark, "raw_readings", rows)), stations, countries
        )
        return exports.publish(
            enriched_df.select(*ENRICHED_READING_SCHEMA.names), str(tmp_path)
        )

    publish(make_reading(), make_reading(station=3))
    assert publish(make_reading(), make_reading("junk", station=9)).count() == 2
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")) == [
        "country=ES/reading_month=2023-03-01",
        "country=__HIVE_DEFAULT_PARTITION__/reading_month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_quarantine_preserves_all_columns_and_malformed_lines(spark, tmp_path):
    raw_df = make_landing_df(
        spark, "raw_readings", [make_reading(), make_reading(value=-999.0)]
    )
    assert exports.quarantine_readings(raw_df, str(tmp_path / "rows")).columns == [
        *raw_df.columns,
        "reason",
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "rows" / "accepted")), "value"
    ) == [(10.0,)]

    # The malformed lines are synthetic test data.
    files_df = make_landing_df(
        spark,
        "late_files",
        [
            {
                "object_key": "k",
                "content": make_csv_text(line(), "1,2", line("x", time="")),
            }
        ],
    )
    assert collect_tuples(
        exports.validate_files(files_df, str(tmp_path / "lines"))
    ) == [("k", False, True, 3, 1, 1, 1)]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "lines"))) == [
        ("k", "1,2", True, False, False),
        ("k", line("x", time=""), False, True, True),
    ]
