"""Test range validation, timestamp parsing and calendar columns."""

import math
from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger import Rules
from airledger.functions.clock import offset_minutes, parse_instant
from airledger.operators.cleaning import (
    clean,
    concentration_readings,
    rejected,
    filter_valid,
)
from airledger.rules import MAX_VALID_VALUES
from tests.made_up import make_landing_df, make_reading, collect_dicts, collect_tuples

RANGE_CASES = [
    ("pm25", 12.5, None),
    ("pm25", 0.0, None),
    ("pm25", -0.0, None),
    ("pm25", -0.1, "negative"),
    ("pm25", None, "null_value"),
    *[(name, 1000.0, None) for name in ("pm25", "pm10", "no2", "o3", "so2", None)],
    *[
        (name, 1000.1, "above_ceiling")
        for name in ("pm25", "pm10", "no2", "o3", "so2", None)
    ],
    ("co", 10000.0, None),
    ("co", 10000.1, "above_ceiling"),
    ("PM25", 5000.0, None),
    ("no", 50000.0, None),
    ("temperature", -3.0, "negative"),
    ("pm25", math.nan, "above_ceiling"),
    ("no", math.nan, None),
    ("no", math.inf, None),
    ("no", -math.inf, "negative"),
]


def make_numbered_readings(spark, cases):
    rows = [
        make_reading(value=value, parameter=name, sensors_id=i)
        for i, (name, value, *_) in enumerate(cases)
    ]
    return make_landing_df(spark, "raw_readings", rows)


def test_each_row_is_valid_or_rejected_with_expected_reason(spark):
    raw_df = make_numbered_readings(spark, RANGE_CASES)
    result_df = (
        filter_valid(raw_df)
        .withColumn("reason", F.lit(None))
        .unionByName(rejected(raw_df))
    )
    assert collect_tuples(result_df, "sensors_id", "reason") == [
        (i, case[2]) for i, case in enumerate(RANGE_CASES)
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*MAX_VALID_VALUES, "no", "PM10", None]),
            st.one_of(
                st.none(), st.floats(), st.floats(990, 1010), st.floats(9990, 10010)
            ),
        ),
        min_size=30,
    )
)
def test_filter_valid_keeps_rows_within_all_applicable_limits(spark, cases):
    def is_valid(name, value):
        max_values = [
            max_value
            for pollutant, max_value in MAX_VALID_VALUES.items()
            if name in (pollutant, None)
        ]
        return (
            value is not None
            and not value < 0
            and all(value <= max_value for max_value in max_values)
        )

    expected = [(i,) for i, case in enumerate(cases) if is_valid(*case)]
    assert (
        collect_tuples(filter_valid(make_numbered_readings(spark, cases)), "sensors_id")
        == expected
    )


def test_rules_are_configurable(spark):
    raw_df = make_numbered_readings(
        spark, [("pm25", -2.0), ("pm25", 5000.0), (None, 5000.0), ("no", 7.0)]
    )
    assert collect_tuples(
        filter_valid(raw_df, Rules(floor=-5.0, ceilings={})), "sensors_id"
    ) == [(0,), (1,), (2,), (3,)]
    assert collect_tuples(
        filter_valid(raw_df, Rules(ceilings={"no": 6})), "sensors_id"
    ) == [(1,)]
    assert collect_tuples(clean(raw_df, Rules(weekend_days=(4,))), "is_weekend") == [
        (True,)
    ]


def test_clean_is_idempotent_and_preserves_concentration_readings(spark):
    raw_df = make_landing_df(
        spark,
        "raw_readings",
        [
            make_reading("2023-01-01T00:30:00+01:00"),
            make_reading("junk"),
            make_reading(units="ppb"),
        ],
    )
    assert collect_tuples(clean(clean(raw_df))) == collect_tuples(clean(raw_df))
    assert collect_tuples(
        concentration_readings(clean(raw_df)), *raw_df.columns
    ) == collect_tuples(concentration_readings(raw_df))


def test_calendar_columns_use_utc_and_are_null_for_unparseable_timestamps(spark):
    unparseable = [
        None,
        "",
        "junk",
        "2023",
        "2023-03-15",
        "12:00:00",
        "2023-02-30T00:00:00Z",
        "2023-03-15T24:00:00",
    ]
    unparseable += [
        "17/03/2023 14:00",
        "17-03-2023 14:00:00",
        "2023-03-15T12:00:00 CET",
        "2023-03-15T12:00:00+xx:00",
    ]
    cases = {
        "2023-03-15T12:00:00Z": ("2023-03-15 12:00:00", 12, 4, 3, False),
        "  2023-03-15 12:00:00 ": ("2023-03-15 12:00:00", 12, 4, 3, False),
        "2023-03-15T12:00:00.25": ("2023-03-15 12:00:00.25", 12, 4, 3, False),
        "2023-03-15T12:00:00.25-00:30": ("2023-03-15 12:30:00.25", 12, 4, 3, False),
        "2023-01-01T00:30:00+01:00": ("2022-12-31 23:30:00", 23, 7, 12, True),
        "2023-01-02T00:30:00+01:00": ("2023-01-01 23:30:00", 23, 1, 1, True),
        "2023-01-07T00:30:00+01:00": ("2023-01-06 23:30:00", 23, 6, 1, False),
        "2023-10-29T02:30:00+02:00": ("2023-10-29 00:30:00", 0, 1, 10, True),
        "2023-10-29T02:30:00+01:00": ("2023-10-29 01:30:00", 1, 1, 10, True),
        "2023-03-12 02:30:00": ("2023-03-12 02:30:00", 2, 1, 3, True),
        "1970-01-01T00:00:00+01:00": ("1969-12-31 23:00:00", 23, 4, 12, False),
    } | dict.fromkeys(unparseable, (None,) * 5)
    raw_df = make_landing_df(
        spark,
        "raw_readings",
        [make_reading(text, sensors_id=i) for i, text in enumerate(cases)],
    )
    cleaned = collect_tuples(
        clean(raw_df),
        "sensors_id",
        "datetime",
        "hour_of_day",
        "day_of_week",
        "month_of_year",
        "is_weekend",
    )
    assert [row[1:] for row in cleaned] == [
        (text and datetime.fromisoformat(text).replace(tzinfo=UTC), *calendar)
        for text, *calendar in cases.values()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-840, 840),
        ),
        min_size=30,
    )
)
def test_timestamp_and_utc_offset_round_trip(spark, cases):
    timestamps = [
        time.replace(microsecond=0, tzinfo=timezone(timedelta(minutes=offset)))
        for time, offset in cases
    ]
    raw_df = make_landing_df(
        spark, "raw_readings", [make_reading(timestamp) for timestamp in timestamps]
    )
    parsed = collect_dicts(
        raw_df.select(
            parse_instant("datetime").alias("instant"),
            offset_minutes("datetime").alias("offset"),
        )
    )
    assert [(row["instant"], row["offset"]) for row in parsed] == list(
        zip(timestamps, [offset for _, offset in cases])
    )
