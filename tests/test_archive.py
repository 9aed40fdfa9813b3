"""Test listing and reading the CSV archive. The malformed lines and corrupt files are synthetic."""

from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from airledger.jobs.measurements import collect_months
from airledger.runtime import create_small_df
from airledger.schemas import (
    CSV_READING_SCHEMA,
    ARCHIVE_PARTITION_COLUMNS,
    LONG,
    STRING,
    build_schema,
)
from airledger.sources import archive as archive_module
from airledger.sources.archive import CsvArchive, scan_csv_tree
from airledger.sources.csv_lines import HEADER, parse_files, split_lines
from tests.made_up import (
    START,
    UG,
    make_csv_text,
    truncate_file,
    make_landing_df,
    key,
    line,
    write_archive_file,
    collect_tuples,
)
from tests.sessions import create_session

COLUMNS = [*CSV_READING_SCHEMA.names, *ARCHIVE_PARTITION_COLUMNS]


def ids(spark, *station_ids):
    return create_small_df(
        spark,
        [(station_id,) for station_id in station_ids],
        build_schema(location_id=LONG),
    )


def read_all(spark, archive, *station_ids):
    manifest = archive.find(ids(spark, *station_ids))
    return archive.read(manifest, collect_months(manifest))


def test_find_lists_only_data_files_for_requested_stations_and_year(spark, tmp_path):
    expected_keys = [key(1, 1), key(1, 1, "b.csv"), key(1, 12), key(2**32 + 1, 2)]
    ignored_keys = [
        key(1, 1, year=2022),
        key(11, 1),
        key(1, 13),
        key(1, "7"),
        key(1, 1, "_SUCCESS"),
        key(1, 1, "old/a.csv.gz"),
    ]
    for object_key in [
        *expected_keys,
        *ignored_keys,
        "records/csv.gz/locationid=1/year=2023/index.json",
    ]:
        write_archive_file(tmp_path / "the archive", object_key, make_csv_text(line()))
    manifest = CsvArchive(f"file://{tmp_path}/the archive/").find(
        ids(spark, 1, 1, 2, 2**32 + 1), 2023
    )
    assert collect_tuples(manifest, "object_key") == sorted(
        (object_key,) for object_key in expected_keys
    )


def test_all_readers_parse_malformed_files_consistently(spark, tmp_path):
    lines = [
        f'1,10," A \\"B\\", C ",t,1e1,-2,"pm25","{UG}",NaN',
        'x1,1.5,"",,north,,,,"12,5"',
        "",
        "1,10",
        line() + ",extra" * 30_000,
        HEADER,
    ]
    files = {
        key(1, 1): "\n" + make_csv_text(*lines),
        key(1, 2): make_csv_text(line(), "  ").upper().replace("\n", "\r\n"),
        key(1, 3, "plain.csv"): f"{line(value=1)}\n{line(value=2)}",
        key(1, 4): "",
        key(1, 4, "no-bytes.csv"): "",
        key(1, 5): HEADER,
        key(1, 13): make_csv_text(line()),
    }
    for object_key, text in files.items():
        write_archive_file(tmp_path, object_key, text)
    late_files_df = make_landing_df(
        spark,
        "late_files",
        [
            {"object_key": object_key, "last_modified": START, "content": text}
            for object_key, text in files.items()
        ],
    )

    default_fields = (
        1,
        10,
        "Somewhere",
        "2023-01-15T12:00:00Z",
        50.0,
        10.0,
        "pm25",
        UG,
    )
    expected = [
        (1, 10, ' A "B", C ', "t", 10.0, -2.0, "pm25", UG, float("nan"), 1, 2023, 1),
        (*[None] * 9, 1, 2023, 1),
        (1, 10, *[None] * 7, 1, 2023, 1),
        (*default_fields, 10.0, 1, 2023, 1),
        (
            None,
            None,
            "location",
            "datetime",
            None,
            None,
            "parameter",
            "units",
            None,
            1,
            2023,
            1,
        ),
        (
            1,
            10,
            "SOMEWHERE",
            default_fields[3],
            50.0,
            10.0,
            "PM25",
            UG.upper(),
            10.0,
            1,
            2023,
            2,
        ),
        (*default_fields, 2.0, 1, 2023, 3),
    ]
    for df in (
        read_all(spark, CsvArchive(str(tmp_path)), 1),
        scan_csv_tree(spark, str(tmp_path)),
        parse_files(late_files_df),
    ):
        assert sorted(map(repr, collect_tuples(df, *COLUMNS))) == sorted(
            map(repr, expected)
        )


@pytest.mark.parametrize(
    ("text", "lines"),
    [
        (None, []),
        ("", []),
        ("\n \t\r\n\r\r\n ", []),
        ("a\na\r\na\r\r\na\r", ["a"] * 4),
        (
            f" \ta \t\r\n\rb\r \nc\rd\n{UG}\r\n\f",
            [" \ta \t", "\rb\r ", "c\rd", UG, "\f"],
        ),
    ],
)
def test_split_lines_strips_only_line_endings_and_skips_blank_lines(spark, text, lines):
    lines_df = split_lines(
        create_small_df(spark, [(text,)], build_schema(text=STRING)), F.col("text")
    )
    assert [row["line"] for row in lines_df.collect()] == lines


def test_many_small_files_are_listed_and_scanned_in_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    stations = range(1, 40 * sc.defaultParallelism)
    for station in stations:
        write_archive_file(tmp_path, key(station, 1), make_csv_text(line(station)))
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "4m"})
    sc.addJobTag("small-files")
    try:
        df = scan_csv_tree(session, str(tmp_path))
        assert collect_tuples(df, "location_id", "src_location_id") == [
            (station, station) for station in stations
        ]
    finally:
        sc.removeJobTag("small-files")
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag("small-files")
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert 0 < max(task_counts) <= 4 * sc.defaultParallelism


@pytest.mark.parametrize(
    ("options", "text", "name"),
    [
        ({"escape": '"'}, '1,10,"A ""B"", C",t,1,2,p,u,3', 'A "B", C'),
        ({"sep": ";"}, "1;10;A, B;t;1;2;p;u;3", "A, B"),
        ({"multiLine": "true"}, '1,10,"A\nB",t,1,2,p,u,3', "A\nB"),
    ],
)
def test_scan_csv_tree_applies_parser_options(spark, tmp_path, options, text, name):
    write_archive_file(tmp_path, key(1, 1), make_csv_text(text))
    assert collect_tuples(
        scan_csv_tree(spark, str(tmp_path), options), "location", "value"
    ) == [(name, 3.0)]


def test_large_file_is_fully_read_and_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airledger.sources.archive._BYTES_PER_TASK", 50_000)
    write_archive_file(
        tmp_path, key(1, 1), make_csv_text(*[line(value=i) for i in range(100_000)])
    )
    write_archive_file(tmp_path, key(1, 2), make_csv_text(line(value=100_000)))
    df = read_all(spark, CsvArchive(str(tmp_path)), 1).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_tuples(df, "value") == [(float(i),) for i in range(100_001)]
    assert df.filter("src_month = 1").select("task").distinct().count() > 1


def test_task_count_per_month_scales_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("airledger.sources.archive._OPEN_COST_BYTES", 0)
    monkeypatch.setattr("airledger.sources.archive._BYTES_PER_TASK", 100_000)
    for day in range(30):
        write_archive_file(tmp_path, key(1, 1, f"{day}.csv"), make_csv_text(line()))
        write_archive_file(
            tmp_path, key(1, 2, f"{day}.csv"), make_csv_text(*[line()] * 500)
        )
    df = read_all(spark, CsvArchive(str(tmp_path)), 1).withColumn(
        "task", F.spark_partition_id()
    )
    tasks_per_month = dict(
        collect_tuples(df.groupBy("src_month").agg(F.count_distinct("task")))
    )
    assert tasks_per_month[1] == 1 and tasks_per_month[2] >= 6


def test_csv_archive_applies_parser_options(spark, tmp_path):
    write_archive_file(
        tmp_path, key(1, 1), make_csv_text('1,10,"A ""B"", C",t,1,2,p,u,3')
    )
    df = read_all(spark, CsvArchive(str(tmp_path), options={"escape": '"'}), 1)
    assert collect_tuples(df, "location", "value") == [('A "B", C', 3.0)]


def test_truncated_gzip_file_raises_instead_of_dropping_rows(spark, tmp_path):
    write_archive_file(
        tmp_path, key(1, 1), make_csv_text(*[line(value=i) for i in range(100)])
    )
    truncate_file(tmp_path / key(1, 1))
    with pytest.raises(PythonException, match="month=01/a.csv.gz"):
        read_all(spark, CsvArchive(str(tmp_path)), 1).count()


def test_unreadable_files_are_reported_without_partial_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_module, "_BLOCK_BYTES", 1000)
    monkeypatch.setattr(archive_module, "_BATCH_BYTES", 4000)
    paths = {
        name: tmp_path / key(1, 1, f"{name}.csv.gz")
        for name in ("cut", "flipped", "gone", "page", "sound")
    }
    for name in paths:
        write_archive_file(
            tmp_path,
            key(1, 1, f"{name}.csv.gz"),
            make_csv_text(*[line(value=i) for i in range(500)]),
        )
    archive = CsvArchive(str(tmp_path))
    manifest = archive.find(ids(spark, 1))
    truncate_file(paths["cut"])
    paths["flipped"].write_bytes(paths["flipped"].read_bytes()[:-8] + bytes(8))
    paths["gone"].unlink()
    paths["page"].write_text("<html>\nBad Gateway\n</html>")
    df = archive.read_or_report(manifest, [(2023, 1)])
    assert collect_tuples(df.filter("error IS NULL"), "value") == [
        (float(i),) for i in range(500)
    ]
    errors = collect_tuples(df.filter("error IS NOT NULL"), "object_key", "error")
    assert [
        (Path(object_key).name, error.partition(":")[0]) for object_key, error in errors
    ] == [
        ("cut.csv.gz", "EOFError"),
        ("flipped.csv.gz", "BadGzipFile"),
        ("gone.csv.gz", "FileNotFoundError"),
        ("page.csv.gz", "BadGzipFile"),
    ]


@pytest.mark.parametrize("year", [2023, None])
def test_find_does_not_list_skipped_month_partitions(
    spark, tmp_path, monkeypatch, year
):
    root = tmp_path / "archive"
    request_log = tmp_path / "requests"
    for file_year, month in [(2021, 5), (2022, 5), (2023, 1), (2023, 2), (2023, 3)]:
        write_archive_file(root, key(1, month, year=file_year), make_csv_text())

    class SpyFileSystem:
        def get_file_info(self, selector):
            with request_log.open("a") as log_file:
                print(
                    selector.base_dir.partition("locationid=")[2]
                    + "/**" * selector.recursive,
                    file=log_file,
                )
            return fs.LocalFileSystem().get_file_info(selector)

    spy_fs = SpyFileSystem()
    monkeypatch.setattr(
        archive_module, "open_folder", lambda uri, anonymous: (spy_fs, uri)
    )
    skipped_months = [(2023, 1), (2023, 3), *[(2022, month) for month in range(1, 13)]]
    listed_months = collect_tuples(
        CsvArchive(str(root)).find(ids(spark, 1), year, skipped_months),
        "src_year",
        "src_month",
    )
    other_months, other_requests = (
        ([], []) if year else ([(2021, 5)], ["1", "1/year=2021/**"])
    )
    assert listed_months == [*other_months, (2023, 2)]
    assert sorted(request_log.read_text().split()) == [
        *other_requests,
        "1/year=2023",
        "1/year=2023/month=02/**",
    ]
