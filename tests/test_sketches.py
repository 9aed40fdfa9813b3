"""Test that approximate aggregates stay within their error bounds and that sampling is unbiased."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airledger.operators.sampling import stratified_sample
from airledger.plans import sketches
from airledger.plans.views_sql import with_views
from tests.compare import run_sql
from tests.made_up import (
    timestamp_at,
    landing,
    make_reading,
    collect_dicts,
    station,
    collect_tuples,
)


@pytest.fixture(scope="module")
def many_readings(tmp_path_factory):
    """Create readings, including sentinel values, whose value and sensor-hour cardinalities exceed every sketch's capacity."""
    rng = random.Random(1)
    sentinel_values = (
        [-999.0] * 50 + [0.0, -0.0] * 25 + [985.0] * 10 + [math.nan, math.inf, None]
    )
    rows = [
        make_reading(
            timestamp_at(i % 2000),
            (
                rng.choice(sentinel_values)
                if rng.random() < 0.012
                else rng.lognormvariate(3, 1)
            ),
            1 + i % 2,
            sensors_id=rng.randrange(40),
            src_month=rng.choice([3, 4]),
        )
        for i in range(60_000)
    ]
    return landing(
        tmp_path_factory.mktemp("many"),
        raw_readings=rows,
        api_stations=[station(1), station(1), station(2)],
    )


@pytest.fixture(params=["many_readings", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return [
        tuple(row.values()) for row in run_sql(with_views(sql), data_dir).to_pylist()
    ]


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT country_code, parameter, list_sort(list(value))
        FROM v_concentrations JOIN v_station_countries USING (location_id) GROUP BY ALL"""
    values_by_group = {
        (country, parameter): values
        for country, parameter, values in query_exact_rows(sql, data_dir)
    }
    estimates = collect_dicts(sketches.approx_value_percentiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row["country_code"], row["parameter"]]
        assert row["n_readings"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            tolerance = len(values) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_distinct_sensor_hours_are_within_five_percent_by_month_and_in_total(
    spark, data_dir
):
    sql = """
        SELECT country_code, src_year, src_month, count(*), count(DISTINCT (sensors_id, hour_start))
        FROM v_sensor_readings JOIN v_station_countries USING (location_id)
        GROUP BY GROUPING SETS ((country_code, src_year, src_month), (country_code))"""
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2)
        for row in query_exact_rows(sql, data_dir)
    }
    assert {
        row[:4]: row[4]
        for row in collect_tuples(
            sketches.approx_distinct_sensor_hours(spark, data_dir)
        )
    } == expected


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    sql = "SELECT parameter, value + 0.0 FROM raw_readings WHERE parameter IS NOT NULL AND isfinite(value)"
    value_counts = Counter(query_exact_rows(sql, data_dir))
    group_sizes = Counter(parameter for parameter, _ in value_counts.elements())
    actual = collect_tuples(sketches.approx_frequent_values(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        pair
        for pair, count in value_counts.items()
        if count >= group_sizes[pair[0]] / 250
    }
    assert len({row[:2] for row in actual}) == len(actual)
    for parameter, value, n_rows, estimate in actual:
        assert (
            n_rows == group_sizes[parameter]
            and value_counts[parameter, value] >= n_rows / 500
        )
        assert abs(estimate - value_counts[parameter, value]) <= n_rows / 1000


def test_stratified_sample_draws_input_rows_from_every_stratum(spark, awkward_dir):
    population = Counter(
        query_exact_rows(
            "SELECT location_id, parameter, epoch(instant), units, value FROM v_station_readings",
            awkward_dir,
        )
    )
    stratum_sizes = Counter(row[:2] for row in population.elements())
    sample = collect_tuples(sketches.stratified_reading_sample(spark, awkward_dir))
    assert (
        Counter((*row[:2], row[2].timestamp(), *row[3:5]) for row in sample)
        <= population
    )
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 24) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[5:]
        == (
            stratum_sizes[row[:2]],
            stratum_sizes[row[:2]] / min(stratum_sizes[row[:2]], 24),
        )
        for row in sample
    )


def test_stratified_sample_is_uniform_with_duplicates_and_independent_of_row_order(
    spark,
):
    # In each of 300 strata, values 0 to 49 occur once, 50 occurs 10 times and 51 occurs 140 times.
    position = F.col("id") % 200
    value = F.when(position < 50, position).when(position < 60, 50).otherwise(51)
    df = spark.range(60_000).select(
        F.floor(F.col("id") / 200).alias("stratum"), value.alias("value")
    )
    sample = collect_tuples(stratified_sample(df, ["stratum"], 20), "stratum", "value")
    bucket_counts = Counter(
        "early" if value < 25 else "late" if value < 50 else value
        for _, value in sample
    )
    expected = {"early": 0.125, "late": 0.125, 50: 0.05, 51: 0.7}
    assert {
        bucket: count / len(sample) for bucket, count in bucket_counts.items()
    } == pytest.approx(expected, abs=0.015)
    assert (
        collect_tuples(
            stratified_sample(df.repartition(5), ["stratum"], 20), "stratum", "value"
        )
        == sample
    )
    assert (
        collect_tuples(
            stratified_sample(df, ["stratum"], 20, seed=1), "stratum", "value"
        )
        != sample
    )
