"""Tests that incremental enrichment of outdated months matches a full refresh."""

import pytest

from airledger.jobs import measurements
from airledger.jobs.enriched_months import enrich_outdated, enrich_year, find_outdated
from airledger.operators.dimensions import flatten_stations
from airledger.operators.enrichment import enrich
from airledger.runtime import create_small_df
from airledger.schemas import COUNTRY_SCHEMA
from airledger.storage.twins import ConcurrentWriteError
from airledger.storage.warehouse import Warehouse, enriched_part
from tests.made_up import make_landing_df, make_reading, station, collect_tuples

STATIONS = [station(1), station(2), station(3)]
OTHER_PROVIDER = {"id": 8, "name": "Agency B"}


def set_dimensions(warehouse, station_records, country_name="Spain"):
    countries_df = create_small_df(
        warehouse.spark, [(1, "ES", country_name)], COUNTRY_SCHEMA
    )
    stations_df = flatten_stations(
        make_landing_df(warehouse.spark, "api_stations", station_records)
    )
    warehouse.replace_together({"countries": countries_df, "stations": stations_df})


def store(warehouse, *rows):
    """Store readings given as (month, location_id, value) tuples."""
    readings = [
        make_reading(src_month=month, location_id=location_id, value=value)
        for month, location_id, value in rows
    ]
    raw_df = make_landing_df(warehouse.spark, "raw_readings", readings)
    measurements.store_months(
        warehouse, raw_df, sorted({(2023, month) for month, *_ in rows})
    )


def catch_up(warehouse):
    """Run ``enrich_outdated`` and return the reason for each month it wrote.

    Also assert that the result matches a full refresh and that no other month was rewritten.
    """
    before = warehouse.snapshot()
    reasons = enrich_outdated(warehouse, 2023)
    after = warehouse.snapshot()
    expected_df = enrich(
        after.measurements(2023), after.read("stations"), after.read("countries")
    )
    assert collect_tuples(after.enriched(2023), *expected_df.columns) == collect_tuples(
        expected_df
    )
    for partition in map(enriched_part, before.enriched_months(2023) - reasons.keys()):
        assert before.folder(partition) == after.folder(partition)
    return {month: reason for (_, month), reason in reasons.items()}


@pytest.fixture
def warehouse(spark, tmp_path):
    """An enriched warehouse with station 1 in January, station 2 in February, and an unknown and a null ID in March."""
    warehouse = Warehouse(spark, str(tmp_path))
    set_dimensions(warehouse, STATIONS)
    store(warehouse, (1, 1, 1.0), (2, 2, 2.0), (3, 9, 3.0), (3, None, 4.0))
    assert enrich_year(warehouse, 2023) == 4
    return warehouse


def test_only_new_and_reloaded_months_are_written(warehouse, tmp_path):
    set_dimensions(
        warehouse,
        [station(location_id, name="Renamed", lat=1.0) for location_id in (3, 2, 1)],
    )
    assert catch_up(warehouse) == {}
    store(warehouse, (2, 2, -1.0), (4, 3, 5.0))
    assert catch_up(warehouse) == {2: "measurements_changed", 4: "not_enriched"}
    assert len(list((tmp_path / "owners").iterdir())) == 1
    assert warehouse.snapshot().row_counts(2023)["enriched"] == 4


def test_station_change_invalidates_months_with_its_readings(warehouse):
    cases = [
        ([station(1), station(2), station(4)], "Spain", []),
        ([station(1), station(1), station(2, monitor=None)], "Spain", [1, 2]),
        ([station(1), station(1), station(9)], "Spain", [2, 3]),
        ([station(1), station(1), station(9)], "España", [1, 3]),
    ]
    for station_records, country_name, expected_months in cases:
        set_dimensions(warehouse, station_records, country_name)
        assert catch_up(warehouse) == dict.fromkeys(expected_months, "stations_changed")


def test_write_from_stale_snapshot_conflicts_even_for_disjoint_months(
    warehouse, monkeypatch
):
    set_dimensions(warehouse, [station(1, provider=OTHER_PROVIDER), station(2)])
    stale_snapshot = warehouse.snapshot()
    set_dimensions(warehouse, [station(1), station(2, provider=OTHER_PROVIDER)])
    assert catch_up(warehouse) == {2: "stations_changed"}
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(Warehouse, "snapshot", lambda _: stale_snapshot)
        enrich_outdated(warehouse, 2023)
    assert find_outdated(warehouse.snapshot(), 2023).reasons == {}
