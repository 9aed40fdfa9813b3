"""Tests that merges are applied exactly once, regardless of where a run is interrupted."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from airledger.jobs import upserts
from airledger.operators.dimensions import flatten_stations
from airledger.runtime import create_small_df
from airledger.schemas import LONG, TIMESTAMP, build_schema
from airledger.storage import merged_table
from airledger.storage.files import write_text
from airledger.storage.merged_table import MergedTable
from tests.made_up import (
    START,
    timestamp_at,
    make_landing_df,
    make_reading,
    station,
    collect_tuples,
)

COUNTS_SCHEMA = build_schema(time=TIMESTAMP, n=LONG)


def add(table, merge_id, counts_by_day):
    """Merge increments into the daily counts. Summing is not idempotent, so a merge applied twice is detectable."""
    changes_df = create_small_df(
        table.spark,
        [(timestamp_at(24 * day), n) for day, n in counts_by_day.items()],
        COUNTS_SCHEMA,
    )
    table.merge(
        merge_id,
        changes_df,
        lambda target_df, source_df: target_df.union(source_df)
        .groupBy("time")
        .agg(F.sum("n").alias("n")),
    )


def collect_counts_by_day(df):
    return {(time - START).days: n for time, n in collect_tuples(df)}


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["time"],
        "time",
        "day",
        {"odd": F.col("n") % 2 == 1},
    )


def fail_on_nth_call(monkeypatch, function_name, call_number):
    """Patch a ``merged_table`` function to raise ``InterruptedError`` on the given call (1-based)."""
    original = getattr(merged_table, function_name)
    call_counter = count(1)

    def failing_wrapper(*args):
        if next(call_counter) == call_number:
            raise InterruptedError
        return original(*args)

    monkeypatch.setattr(merged_table, function_name, failing_wrapper)


def list_data_files(directory):
    return set(directory.rglob("part-*.parquet"))


def test_merge_writes_only_affected_partitions_once_and_updates_extracts(
    table, tmp_path
):
    add(table, "a", {0: 1, 1: 1})
    files_before = list_data_files(tmp_path)
    add(table, "b", {1: 1, 2: 1})
    add(table, "a", {0: 1, 1: 1})
    add(table, "c", {})
    assert collect_counts_by_day(table.read()) == {0: 1, 1: 2, 2: 1}
    assert collect_counts_by_day(table.read("odd")) == {0: 1, 2: 1}
    assert {
        str(path.parent.relative_to(tmp_path))
        for path in list_data_files(tmp_path) ^ files_before
    } == {
        "current/part=2023-03-16/copy=1",
        "current/part=2023-03-17/copy=0",
        "odd/part=2023-03-17/copy=0",
    }


@pytest.mark.parametrize(
    ("function", "call"),
    [("publish", 1), ("write_parts", 4), ("write_text", 1), ("publish", 2)],
)
def test_merges_retried_after_interruption_apply_exactly_once(
    table, monkeypatch, function, call
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_nth_call(patch, function, call)
        add(table, "a", {0: 1, 1: 1})
        add(table, "b", {1: 1, 2: 1})
    assert (
        collect_counts_by_day(table.read())
        == collect_counts_by_day(table.read("odd"))
        in ({}, {0: 1, 1: 1})
    )
    add(table, "a", {0: 1, 1: 1})
    add(table, "b", {1: 1, 2: 1})
    assert collect_counts_by_day(table.read()) == {0: 1, 1: 2, 2: 1}
    assert collect_counts_by_day(table.read("odd")) == {0: 1, 2: 1}


def test_partial_manifest_write_keeps_previous_manifest_active(table, monkeypatch):
    def write_partial_text(spark, path, text):
        write_text(spark, path, text[: len(text) // 2])
        raise InterruptedError

    add(table, "a", {0: 1, 1: 1})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("airledger.storage.files.write_text", write_partial_text)
        add(table, "b", {1: 1})
    assert collect_counts_by_day(table.read()) == {0: 1, 1: 1}
    add(table, "c", {1: 10})
    add(table, "b", {1: 1})
    assert collect_counts_by_day(table.read()) == {0: 1, 1: 12}


def test_upsert_keeps_latest_delivery_regardless_of_merge_order(either_spark, tmp_path):
    def make_delivery_df(offset_days, *values):
        rows = [
            make_reading(
                timestamp_at(hour), value, delivered_at=START + timedelta(offset_days)
            )
            for hour, value in enumerate(values)
        ]
        return make_landing_df(either_spark, "raw_readings", rows)

    table = upserts.open_readings_table(either_spark, str(tmp_path))
    upserts.merge_readings(table, make_delivery_df(2, 5.0, 5.0, 5.0), "first")
    merged_df = upserts.merge_readings(
        table, make_delivery_df(3, 1.0, 5.0, -999.0, 7.0), "second"
    )
    assert [
        row[1:] for row in collect_tuples(merged_df, "datetime", "value", "change")
    ] == [
        (1.0, "updated"),
        (5.0, "unchanged"),
        (5.0, "unchanged"),
        (7.0, "inserted"),
    ]
    merged_df = upserts.merge_readings(
        table, make_delivery_df(1, 9.0, 9.0, 9.0, 9.0), "older"
    )
    assert collect_tuples(merged_df, "value", "change") == [
        (value, "unchanged") for value in (1.0, 5.0, 5.0, 7.0)
    ]


def test_station_upsert_retains_absent_stations_and_is_idempotent(spark, tmp_path):
    def merge(merge_id, *stations):
        merged_df = upserts.merge_stations(
            table,
            flatten_stations(make_landing_df(spark, "api_stations", stations)),
            merge_id,
        )
        return collect_tuples(merged_df, "location_id", "location_name", "change")

    table = upserts.open_stations_table(spark, str(tmp_path))
    merge("first", station(1), station(2))
    incoming_stations = [
        station(2, name=None),
        station(3, name="A"),
        station(3, name="B"),
    ]
    assert merge("second", *incoming_stations) == [
        (1, "Station 1", "absent"),
        (2, None, "updated"),
        (3, "B", "inserted"),
    ]
    assert merge("third", *incoming_stations) == [
        (1, "Station 1", "absent"),
        (2, None, "unchanged"),
        (3, "B", "unchanged"),
    ]
