"""Test physical plans for scan pruning, shuffle counts and the absence of Python UDFs on readings."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airledger.jobs.measurements import load_pending, store_months
from airledger.operators.versions import latest_readings
from airledger.plans.index import PLANS
from airledger.sources.archive import CsvArchive
from airledger.sources.csv_lines import split_lines
from airledger.storage.warehouse import Warehouse
from tests.made_up import (
    make_csv_text,
    make_landing_df,
    key,
    line,
    write_archive_file,
    make_reading,
)
from tests.sessions import NO_COALESCE_CONF, create_session

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


def explain_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_readings", 0),
        ("normalize_units", 0),
        ("join_countries", 0),
        ("daily_station_stats", 1),
        ("hourly_pollutant_matrix", 1),
        ("robust_spikes", 1),
        ("sigma_clipped_baselines", 1),
        ("pm10_exceedance_days", 2),
        ("sensor_completeness", 2),
    ],
)
def test_readings_are_scanned_and_parsed_once_with_minimal_shuffles(
    spark, awkward_dir, name, shuffles
):
    plan = explain_plan(PLANS[name](spark, awkward_dir))
    assert plan.count("raw_readings.parquet") == 1
    assert plan.count("as timestamp_ntz)") == 1
    assert steps(plan, "Exchange") == shuffles
    assert "GreaterThanOrEqual(value,0.0)" in plan
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = explain_plan(PLANS["ozone_daily_max_8h"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<location_id:bigint,datetime:string,parameter:string,units:string,value:double>"
        in plan
    )
    assert "EqualTo(parameter,o3)" in plan


def test_no_broadcast_above_threshold(tight_spark, awkward_dir):
    assert "Broadcast" not in explain_plan(
        PLANS["enrich_readings"](tight_spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["most_polluted_stations", "stratified_reading_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(PLANS[name](spark, awkward_dir))
    )


def test_reading_one_year_of_measurements_prunes_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    store_months(
        warehouse,
        make_landing_df(
            spark, "raw_readings", [make_reading(), make_reading(src_year=2022)]
        ),
        [(2022, 3), (2023, 3)],
    )
    year_df = warehouse.measurements(2023)
    assert all("src_year=2023" in path for path in year_df.inputFiles())
    assert re.search(
        r"PartitionFilters: \[.*src_month", explain_plan(year_df.where("src_month = 3"))
    )


@pytest.mark.parametrize("years", [[2023], range(2020, 2024)])
def test_load_codegen_stays_within_jit_limit_regardless_of_month_count(
    spark, tmp_path, monkeypatch, years
):
    # Disable AQE because an adaptive plan exposes no generated code until it is executed.
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    written_dfs = []
    months = [(year, month) for year in years for month in range(1, 13)]
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    for year, month in months:
        write_archive_file(
            tmp_path / "archive", key(1, month, year=year), make_csv_text(line())
        )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    archive = CsvArchive(str(tmp_path / "archive"))
    assert load_pending(
        warehouse, archive, session.range(1, 2).toDF("location_id")
    ) == dict.fromkeys(months, 1)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(written_dfs[-1], "codegen")
    )
    assert max(map(int, method_sizes)) <= HUGE_METHOD_BYTES


def test_rtrim_applies_only_to_lines_ending_in_carriage_return(spark):
    plan = explain_plan(split_lines(spark.range(1), F.col("id").cast("string")))
    assert re.findall(r"\b[br]?trim\(", plan) == ["rtrim("]
    assert re.search(r"CASE WHEN EndsWith\([^)]*\) THEN rtrim\(", plan)


def test_latest_readings_shuffles_once_and_keeps_each_sensor_day_in_one_partition(
    spark,
):
    timestamps = [
        f"2023-03-{day:02d}T{hour:02d}:00:00Z"
        for day in range(1, 11)
        for hour in range(24)
    ]
    raw_df = make_landing_df(
        create_session(spark, NO_COALESCE_CONF),
        "raw_readings",
        [make_reading(datetime=timestamp) for timestamp in timestamps * 2],
    )
    latest_df = latest_readings(raw_df)
    assert steps(explain_plan(latest_df), "Exchange") == 1
    rows = latest_df.select(
        F.unix_seconds("datetime"), F.spark_partition_id(), "n_copies"
    ).collect()
    day_partitions = {
        (seconds // 86400, partition_id) for seconds, partition_id, _ in rows
    }
    assert [n_copies for *_, n_copies in rows] == [2] * len(timestamps)
    assert (
        len(day_partitions) == 10
        and len({partition_id for _, partition_id in day_partitions}) > 1
    )
