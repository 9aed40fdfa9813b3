"""Test diffing two table versions and rolling back to an earlier version."""

import random
from collections import Counter

import pytest

from airledger.jobs import rollback
from airledger.jobs.enriched_months import enrich_outdated, find_outdated
from airledger.operators.changes import row_changes, station_changes
from airledger.runtime import create_small_df
from airledger.schemas import BOOLEAN, INT, LONG, STRING, build_schema
from airledger.storage.twins import VersionUnavailableError
from airledger.storage.warehouse import Warehouse
from tests.made_up import station, collect_tuples
from tests.test_enriched_months import OTHER_PROVIDER, set_dimensions, store

COMPARED_COLUMNS = ["src_month", "value", "provider_name"]


@pytest.fixture
def spoilt(spark, tmp_path):
    """Return a warehouse and its last good version. Later commits reload February, load March and change station 1."""
    warehouse = Warehouse(spark, str(tmp_path))
    set_dimensions(warehouse, [station(1), station(2)])
    store(warehouse, (1, 1, 1.0), (2, 2, 2.0), (2, 2, 2.0))
    enrich_outdated(warehouse, 2023)
    good_version = warehouse.snapshot().version
    set_dimensions(warehouse, [station(1, provider=OTHER_PROVIDER), station(2)])
    store(warehouse, (2, 2, 2.0), (2, 2, 9.0), (3, 2, 3.0))
    enrich_outdated(warehouse, 2023)
    return warehouse, good_version


def test_row_changes_match_multiset_difference(spark):
    choice = random.Random(5).choice
    schema = build_schema(group=INT, a=INT, b=INT)
    before, after = (
        [tuple(choice([None, 1, 2]) for _ in schema) for _ in range(size)]
        for size in (60, 45)
    )
    multisets = [
        Counter(before),
        Counter(after),
        Counter(before) - Counter(after),
        Counter(after) - Counter(before),
    ]
    expected = [
        (
            group,
            *[
                sum(row[0] == group for row in multiset.elements())
                for multiset in multisets
            ],
        )
        for group in (1, 2, None)
    ]
    dfs = [create_small_df(spark, rows, schema) for rows in (before, after)]
    assert collect_tuples(row_changes(*dfs, ["group"])) == expected


def test_station_changes_count_each_station_once(spark):
    schema = build_schema(country_code=STRING, location_id=LONG, is_monitor=BOOLEAN)
    before = [
        (code, station_id, True)
        for code in ("ES", "PT", None)
        for station_id in range(4)
    ] + [("ES", 0, False)]
    after = [
        ("ES", 0, True),
        ("ES", 0, None),
        ("ES", 1, None),
        ("ES", 9, True),
        ("PT", 0, True),
        ("PT", 1, True),
    ]
    changes_df = station_changes(
        *[
            create_small_df(spark, rows, schema)
            for rows in (before, [*after, ("FR", None, True)])
        ]
    )
    assert collect_tuples(changes_df) == [
        ("ES", 4, 3, 2, 1, 4, 3, True),
        ("PT", 4, 2, 2, 0, 4, 2, False),
        (None, 4, 0, 4, 0, 4, 4, False),
    ]


def test_diff_scans_only_rewritten_months_and_full_restore_writes_no_data_files(
    spoilt, tmp_path
):
    warehouse, good_version = spoilt
    good_snapshot = warehouse.snapshot(good_version)
    latest_snapshot = warehouse.snapshot()
    files_before = set(tmp_path.rglob("*.parquet"))
    changes_df = rollback.count_changed_rows(
        good_snapshot, latest_snapshot, "measurements", ["location_id"]
    )
    assert collect_tuples(changes_df) == [
        (2023, 2, 2, 2, 2, 1, 1),
        (2023, 3, 2, 0, 1, 0, 1),
    ]
    assert not [path for path in changes_df.inputFiles() if "src_month=1" in path]

    rollback.restore_all(warehouse, good_version)
    assert collect_tuples(warehouse.enriched(), *COMPARED_COLUMNS) == [
        (1, 1.0, "Agency A"),
        (2, 2.0, "Agency A"),
        (2, 2.0, "Agency A"),
    ]
    assert (
        warehouse.finished_months() == {(2023, 1), (2023, 2)}
        and set(tmp_path.rglob("*.parquet")) == files_before
    )
    assert find_outdated(warehouse.snapshot(), 2023).reasons == {}
    assert collect_tuples(warehouse.snapshot().commits()) == collect_tuples(
        good_snapshot.commits()
    )
    assert collect_tuples(warehouse.versions(), "version", "state")[-1] == (
        latest_snapshot.version + 1,
        "restored",
    )

    rollback.restore_all(warehouse, latest_snapshot.version)
    assert collect_tuples(warehouse.enriched()) == collect_tuples(
        latest_snapshot.enriched()
    )


def test_dimensions_and_months_restore_independently_and_reenrich_only_affected_months(
    spoilt,
):
    warehouse, good_version = spoilt
    assert rollback.restore_dimensions(warehouse, good_version) == {
        (2023, 1): "stations_changed"
    }
    assert collect_tuples(warehouse.enriched(), *COMPARED_COLUMNS) == [
        (*row, "Agency A") for row in [(1, 1), (2, 2), (2, 9), (3, 3)]
    ]
    with pytest.raises(VersionUnavailableError):
        rollback.restore_months(warehouse, good_version, [(2023, 2), (2023, 3)])
    assert rollback.restore_months(warehouse, good_version, [(2023, 2)]) == {
        (2023, 2): "measurements_changed"
    }
    assert collect_tuples(warehouse.enriched(), "src_month", "value") == [
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
    ]
    with pytest.raises(VersionUnavailableError):
        rollback.restore_dimensions(warehouse, 1)
