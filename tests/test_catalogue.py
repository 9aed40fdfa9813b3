"""Test API response parsing, pagination and dimension table refreshes."""

import json

import pytest
from pyspark.sql import functions as F

from airledger.jobs import catalogue
from airledger.jobs.catalogue import (
    Fetch,
    count_dimension_rows,
    publish_dimensions,
    refresh_countries,
    refresh_dimensions,
)
from airledger.operators.changes import MonitorLossLimit
from airledger.operators.paging import audit_pagination, resolve_pagination
from airledger.runtime import create_small_df
from airledger.schemas import (
    COUNTRY_SCHEMA,
    RESPONSE_SCHEMA,
    SENSOR_SCHEMA,
    STATION_SCHEMA,
)
from airledger.sources.replies import ServiceError
from airledger.storage.twins import ConcurrentWriteError
from airledger.storage.warehouse import Warehouse
from tests.made_up import (
    UG,
    timestamp_at,
    body,
    make_landing_df,
    pages,
    collect_dicts,
    station,
    collect_tuples,
)

COUNTRIES_BODY = body(
    *[
        {"id": country_id, "code": code, "name": code}
        for country_id, code in enumerate(["US", "ES", "es", None, "GB"])
    ]
)


def country_replies(spark, *responses):
    return create_small_df(
        spark,
        [(timestamp_at(i), *response) for i, response in enumerate(responses)],
        RESPONSE_SCHEMA,
    )


def make_fetch(spark, station_pages):
    return Fetch(
        country_replies(spark, (200, COUNTRIES_BODY)),
        make_landing_df(spark, "station_pages", station_pages),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_pagination_audit_reports_status_and_counts(spark):
    partial_page = body(station(1))
    full_page = body(station(1), station(2))
    # Synthetic response bodies that are not valid JSON objects.
    invalid_bodies = [
        full_page[:-1],
        full_page + " x",
        "{'results': []}",
        "[]",
        "null",
        "",
        None,
    ]
    cases = {
        ("complete", 1, 1): [(1, 200, partial_page)],
        ("complete", 3, 5): [
            (1, 200, full_page),
            (2, 200, full_page),
            (3, 200, partial_page),
            (4, 200, full_page),
        ],
        ("complete", 2, 2): [(1, 200, full_page), (2, 200, body())],
        ("complete", 1, 0): [(1, 200, '{"meta": {}}'), (1, 200, full_page)],
        ("complete", 2, 3): [
            (1, 200, full_page),
            (2, 429, '{"detail": "Slow down"}'),
            (2, None, None),
            (2, 200, partial_page),
        ],
        ("failed", 0, 0): [
            (1, 401, partial_page),
            *[(1, 200, text) for text in invalid_bodies],
            (2, 200, partial_page),
        ],
        ("failed", 1, 2): [(1, 200, full_page), (2, 500, "<html>")],
        ("missing", 0, 0): [(2, 200, partial_page)],
        ("missing", 1, 2): [(1, 200, full_page), (3, 200, partial_page)],
    }
    page_rows = [
        row
        for walk_id, responses in enumerate(cases.values())
        for row in pages(walk_id, *responses)
    ]
    audit_df = audit_pagination(
        resolve_pagination(make_landing_df(spark, "station_pages", page_rows))
    )
    assert [
        row[1:]
        for row in collect_tuples(audit_df, "walk_id", "ending", "n_pages", "n_records")
    ] == list(cases)


def test_refresh_flattens_records_and_keeps_pollutant_sensors(spark, warehouse):
    sensors = [
        {"id": sensor_id, "parameter": {"name": name, "units": UG}}
        for sensor_id, name in enumerate(["co", "no", "PM25"])
    ]
    full_record = station(
        1,
        41.5,
        2.25,
        name='Plaça "Nord"',
        sensors=[*sensors, sensors[0], None],
        unknown=[1],
    )
    minimal_record = {"id": 2, "country": None, "datetime_first": {}, "sensors": None}
    out_of_scope_pages = pages(2, (1, 200, body(station(3))), country=0)
    refresh_dimensions(
        warehouse,
        make_fetch(
            spark,
            pages(1, (1, 200, body(full_record, minimal_record)), page_size=3)
            + out_of_scope_pages,
        ),
    )

    assert collect_tuples(warehouse.read("countries")) == [
        (1, "ES", "ES"),
        (4, "GB", "GB"),
    ]
    assert collect_tuples(warehouse.read("stations")) == [
        (
            1,
            'Plaça "Nord"',
            1,
            "ES",
            7,
            "Agency A",
            True,
            41.5,
            2.25,
            "2016-01-01T00:00:00Z",
            "2024-01-01T00:00:00Z",
        ),
        (2, *[None] * 10),
    ]
    assert collect_tuples(warehouse.read("sensors")) == [(0, 1, "co", UG)] * 2
    assert collect_tuples(count_dimension_rows(warehouse)) == [
        ("countries", 2, 2),
        ("sensors", 2, 1),
        ("stations", 2, 2),
    ]

    refresh_dimensions(warehouse, make_fetch(spark, pages(1, (1, 200, body()))))
    for table, schema in (("stations", STATION_SCHEMA), ("sensors", SENSOR_SCHEMA)):
        stored_df = spark.read.parquet(warehouse.path(table))
        assert (stored_df.schema, stored_df.count()) == (schema, 0)


@pytest.mark.parametrize(
    "reply",
    [
        (500, COUNTRIES_BODY),
        (200, COUNTRIES_BODY[:30]),
        (200, json.dumps({"detail": "No entry"})),
    ],
)
def test_error_response_leaves_countries_unchanged(spark, warehouse, reply):
    refresh_countries(
        warehouse, country_replies(spark, reply, (200, COUNTRIES_BODY), (200, body()))
    )
    with pytest.raises(ServiceError):
        refresh_countries(warehouse, country_replies(spark, reply))
    assert warehouse.read("countries").count() == 2


def test_incomplete_pagination_is_logged_or_rejected(spark, warehouse, caplog):
    refresh_dimensions(
        warehouse,
        make_fetch(
            spark, pages(1, (1, 200, body(station(1), station(2))), (2, 429, "{}"))
        ),
    )
    assert "1 station walks were cut short" in caplog.text
    assert collect_dicts(warehouse.read("fetch_audit"))[0]["ending"] == "failed"

    with pytest.raises(ServiceError):
        refresh_dimensions(
            warehouse,
            make_fetch(spark, pages(1, (1, 503, None))),
            require_complete=True,
        )
    assert collect_tuples(warehouse.read("stations"), "location_id") == [(1,), (2,)]


def publish_numbered_dimensions(warehouse, record_id):
    countries_df = create_small_df(
        warehouse.spark, [(record_id, "ES", "Spain")], COUNTRY_SCHEMA
    )
    publish_dimensions(
        warehouse,
        countries_df,
        make_landing_df(warehouse.spark, "api_stations", [station(record_id)]),
    )


def get_dimension_ids(snapshot):
    return [
        row[0]
        for table in ("countries", "stations", "sensors")
        for row in collect_tuples(snapshot.read(table))
    ]


def test_refresh_fails_on_concurrent_write_during_parsing(
    spark, warehouse, monkeypatch
):
    original_accept_records = catalogue.accept_records

    def accept_after_concurrent_write(*args):
        publish_numbered_dimensions(warehouse, 2)
        return original_accept_records(*args)

    monkeypatch.setattr(catalogue, "accept_records", accept_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        refresh_dimensions(
            warehouse, make_fetch(spark, pages(1, (1, 200, body(station(1)))))
        )
    assert get_dimension_ids(warehouse.snapshot()) == [2, 2, 20]


def test_loss_limit_blocks_refresh_truncated_by_empty_page(spark, warehouse):
    stations = [station(station_id) for station_id in range(1, 7)]
    all_pages = pages(
        1,
        (1, 200, body(*stations[:2])),
        (2, 200, body(*stations[2:4])),
        (3, 200, body(*stations[4:])),
    )
    refresh_dimensions(
        warehouse, make_fetch(spark, all_pages), loss_limit=MonitorLossLimit()
    )
    assert collect_tuples(warehouse.read("station_changes")) == [
        ("ES", 0, 6, 0, 6, 0, 0, False)
    ]

    truncated_fetch = make_fetch(
        spark, pages(1, (1, 200, body(*stations[:2])), (2, 200, body()))
    )
    previous_snapshot = warehouse.snapshot()
    with pytest.raises(catalogue.SuspectRefreshError):
        refresh_dimensions(
            warehouse,
            truncated_fetch,
            require_complete=True,
            loss_limit=MonitorLossLimit(),
        )
    assert get_dimension_ids(warehouse.snapshot()) == get_dimension_ids(
        previous_snapshot
    )
    assert collect_tuples(warehouse.read("station_changes")) == [
        ("ES", 6, 2, 4, 0, 6, 4, True)
    ]

    refresh_dimensions(warehouse, truncated_fetch, loss_limit=MonitorLossLimit(share=1))
    assert collect_tuples(warehouse.read("stations"), "location_id") == [(1,), (2,)]


def test_task_failure_during_write_preserves_existing_rows(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("countries")
    publish_numbered_dimensions(warehouse, 1)
    failing_df = warehouse.read("countries").withColumn(
        "country_name", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("countries", failing_df)
    assert collect_tuples(warehouse.read("countries")) == [(1, "ES", "Spain")]
