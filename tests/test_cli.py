"""End-to-end CLI tests using saved API responses and gzip CSV files."""

import pytest

from airledger.cli import API_KEY_VARIABLE, main
from airledger.runtime import create_small_df
from airledger.schemas import RESPONSE_SCHEMA
from airledger.storage.warehouse import Warehouse
from tests.made_up import (
    START,
    body,
    make_csv_text,
    truncate_file,
    make_landing_df,
    key,
    line,
    pages,
    write_archive_file,
    station,
    collect_tuples,
)


@pytest.fixture
def sources(spark, tmp_path):
    """Write saved API responses and a CSV archive, and return the CLI arguments that point to them."""
    countries = body(
        {"id": 1, "code": "ES", "name": "Spain"},
        {"id": 2, "code": "US", "name": "States"},
    )
    create_small_df(spark, [(START, 200, countries)], RESPONSE_SCHEMA).write.parquet(
        str(tmp_path / "replies/country_replies")
    )
    stations = pages(
        1, (1, 200, body(station(1), station(2, monitor=False))), (2, 200, body())
    )
    make_landing_df(spark, "station_pages", stations).write.parquet(
        str(tmp_path / "replies/station_pages")
    )
    write_archive_file(
        tmp_path / "archive",
        key(1, 1),
        make_csv_text(line(), line(value=-999), line(7)),
    )
    write_archive_file(tmp_path / "archive", key(2, 1), make_csv_text(line(2)))
    write_archive_file(
        tmp_path / "archive", key(1, 12, year=2022), make_csv_text(line())
    )
    return [
        "--replies",
        str(tmp_path / "replies"),
        "--archive",
        str(tmp_path / "archive"),
    ]


def test_etl_rerun_backfill_reload_and_restore(spark, sources, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    output_args = ["--output", warehouse.root]
    main(["etl", *sources, *output_args])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in stdout
        for row in (
            "countries|1",
            "stations|2",
            "sensors|2",
            "measurements|2",
            "enriched|2",
        )
    )
    measurement_files = warehouse.measurements().inputFiles()
    enriched_files = warehouse.enriched().inputFiles()
    initial_version = warehouse.snapshot().version

    write_archive_file(
        tmp_path / "archive", key(1, 1, "late.csv.gz"), make_csv_text(line(value=5))
    )
    main(["etl", *sources, *output_args])
    assert (
        warehouse.measurements().inputFiles() == measurement_files
        and warehouse.enriched().inputFiles() == enriched_files
    )
    assert collect_tuples(warehouse.enriched(), "location_id", "country_name") == [
        (1, "Spain"),
        (7, None),
    ]

    main(["backfill", *sources[2:], *output_args])
    main(["reload", *sources[2:], *output_args])
    assert collect_tuples(warehouse.enriched(), "src_year", "value") == [
        (2022, 10.0),
        (2023, 5.0),
        (2023, 10.0),
        (2023, 10.0),
    ]

    capsys.readouterr()
    main(["verify", *output_args])
    assert capsys.readouterr().out.count("|ok") == 2

    main(["versions", *output_args])
    assert "[countries, sensors, stations]" in capsys.readouterr().out
    main(["changes", "measurements", "--since", str(initial_version), *output_args])
    assert "|2023|1|2|3|0|1|" in capsys.readouterr().out.replace(" ", "")
    main(["restore", str(initial_version), "--months", "2023-01", *output_args])
    assert collect_tuples(warehouse.enriched(), "src_year", "value") == [
        (2022, 10.0),
        (2023, 10.0),
        (2023, 10.0),
    ]
    with pytest.raises(SystemExit, match="has no version 999"):
        main(["restore", "999", *output_args])


def test_corrupt_files_fail_the_run_unless_skipped(spark, sources, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    output_args = ["--output", warehouse.root]
    write_archive_file(
        tmp_path / "archive", key(1, 1, "broken.csv.gz"), make_csv_text(line())
    )
    truncate_file(tmp_path / "archive" / key(1, 1, "broken.csv.gz"))
    with pytest.raises(SystemExit, match="2023-01 not stored"):
        main(["etl", *sources, *output_args])
    main(["failed", *output_args])
    assert "broken.csv.gz|EOFError" in capsys.readouterr().out

    main(["backfill", *sources[2:], *output_args, "--skip-broken"])
    warehouse.replace("stations", warehouse.read("stations").replace(False, True))
    main(["sync", *sources[2:], *output_args, "--skip-broken"])
    assert collect_tuples(warehouse.enriched(2023), "location_id") == [(1,), (2,), (7,)]
    assert warehouse.read("failed_files").count() == 1

    write_archive_file(
        tmp_path / "archive", key(1, 1, "broken.csv.gz"), make_csv_text(line())
    )
    main(["retry", *sources[2:], *output_args])
    enriched_df = warehouse.enriched(2023)
    assert (
        collect_tuples(enriched_df, "location_id") == [(1,), (1,), (2,), (7,)]
        and warehouse.read("failed_files").isEmpty()
    )
    main(["enrich", *output_args, "--only-outdated"])
    assert warehouse.enriched(2023).inputFiles() == enriched_df.inputFiles()


def test_run_executes_plan_on_landing_data(spark, sources, tmp_path):
    main(["land", *sources, str(tmp_path / "landing")])
    main(
        [
            "run",
            "reconcile_listing_with_rows",
            str(tmp_path / "landing"),
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        (1, 2022, 12, 1, 1, "both"),
        (1, 2023, 1, 1, 3, "both"),
        (2, 2023, 1, 1, 1, "both"),
    ]


def test_usage_errors_exit_with_clear_message(sources, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        main(["crawl", *sources, "--service-url", "https://catalogue.invalid"])
    with pytest.raises(SystemExit, match="takes no --year"):
        main(["run", "clean_readings", str(tmp_path), "--year", "2022"])


def test_list_prints_available_plans(capsys):
    main(["list"])
    assert "nearest_monitor" in capsys.readouterr().out
