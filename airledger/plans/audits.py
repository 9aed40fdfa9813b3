"""Data quality audits of the station catalogue, and of readings against the catalogue.

Readings are either pre-aggregated per station or joined to the catalogue with ``lookup``, so a
high-volume station never becomes a hot join key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import parse_instant, utc_month
from airledger.functions.quality import rejection_reason
from airledger.operators.cleaning import concentration_readings, filter_valid
from airledger.operators.dimensions import (
    filter_pollutant_sensors,
    explode_sensors,
    station_countries,
    station_providers,
)
from airledger.operators.drift import distribution_distances
from airledger.operators.joins import lookup, lookup_groups
from airledger.operators.paging import audit_pagination, resolve_pagination
from airledger.operators.versions import READING_KEY, filter_keyed_readings
from airledger.sources.landing import (
    read_countries,
    read_raw,
    read_stations,
    read_table,
)


def station_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated fetch is ``complete``, ``failed`` on a page, or has a ``missing`` page.

    An error page has no results, so it looks like the end of the list unless the status is checked.
    ``n_pages`` and ``n_records`` count accepted pages and records; ``n_replies`` and ``n_failed`` cover
    all attempts.
    """
    return audit_pagination(
        resolve_pagination(read_table(spark, data_dir, "station_pages"))
    )


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations, monitors and sensors that measure each pollutant in each country.

    Shows where a country's statistics depend on only a few instruments. Duplicate ids are counted
    once.
    """
    sensors = filter_pollutant_sensors(
        explode_sensors(
            read_table(spark, data_dir, "api_stations"), "country", "is_monitor"
        )
    )
    return sensors.groupBy(
        F.col("country.code").alias("country_code"), F.col("param").alias("parameter")
    ).agg(
        F.count_distinct("location_id").alias("n_stations"),
        F.count_distinct(F.when(F.col("is_monitor"), F.col("location_id"))).alias(
            "n_monitors"
        ),
        F.count_distinct("sensor_id").alias("n_sensors"),
    )


def _count_by_provider(
    df: DataFrame, data_dir: str, keys: list[str], count_exprs: dict[str, Column]
) -> DataFrame:
    """Count rows under each provider listed for their station, or under null if the catalogue has none."""
    per_station = df.groupBy("location_id", *keys).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    with_provider = per_station.join(
        station_providers(read_stations(df.sparkSession, data_dir)),
        "location_id",
        "left",
    )
    return with_provider.groupBy("provider_name", *keys).agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )


def cleaning_loss_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each cleaning rule, per provider and parameter.

    A high rejection rate indicates a systematic problem, such as an error code or wrong units. ``n_raw``
    is the sum of ``n_null``, ``n_negative``, ``n_above`` and ``n_kept``.
    """
    reason = F.col("reason")
    count_exprs = {
        "n_raw": F.count("*"),
        "n_null": F.count_if(reason == "null_value"),
        "n_negative": F.count_if(reason == "negative"),
        "n_above": F.count_if(reason == "above_ceiling"),
        "n_kept": F.count_if(reason.isNull()),
        "n_kept_without_time": F.count_if(reason.isNull() & F.col("untimed")),
    }
    flagged = read_raw(spark, data_dir).withColumns(
        {"reason": rejection_reason(), "untimed": parse_instant("datetime").isNull()}
    )
    return _count_by_provider(flagged, data_dir, ["parameter"], count_exprs)


def revisions_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's duplicated readings, and how many of them were revised to a different value.

    If revisions are common, a month should be reloaded some time after it is first complete.
    """
    readings = (
        filter_keyed_readings(read_raw(spark, data_dir))
        .groupBy("location_id", *READING_KEY)
        .agg(
            (F.count("*") > 1).alias("repeated"),
            (F.min("value") != F.max("value")).alias("revised"),
        )
    )
    count_exprs = {
        "n_readings": F.count("*"),
        "n_repeated": F.count_if("repeated"),
        "n_revised": F.count_if("revised"),
    }
    return _count_by_provider(readings, data_dir, [], count_exprs)


def reading_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per archive station that are misfiled or fail referential integrity checks against the catalogue.

    A row is counted under the first integrity check it fails: its station is unknown, its sensor is not
    listed at that station, or no catalogue entry for the sensor matches its parameter and units.
    """
    stations = read_table(spark, data_dir, "api_stations")
    sensors = (
        explode_sensors(stations)
        .toDF("sensors_id", "location_id", "parameter", "units")
        .dropna(subset="sensors_id")
    )
    reference_dfs = {
        "station_known": stations.select(F.col("id").alias("location_id")),
        "sensor_known": sensors.select("location_id", "sensors_id"),
        "agrees": sensors,
    }
    series_counts = (
        read_raw(spark, data_dir).groupBy("src_location_id", *sensors.columns).count()
    )
    for flag, reference_df in reference_dfs.items():
        series_counts = lookup_groups(
            series_counts,
            reference_df.distinct().withColumn(flag, F.lit(True)),
            reference_df.columns,
            "left",
        )
    station_known, sensor_known, metadata_matches = (
        F.col(flag).isNotNull() for flag in reference_dfs
    )
    conditions = {
        "n_rows": F.lit(True),
        "n_misfiled": ~F.col("location_id").eqNullSafe(F.col("src_location_id")),
        "n_unknown_station": ~station_known,
        "n_unknown_sensor": station_known & ~sensor_known,
        "n_mismatch": sensor_known & ~metadata_matches,
    }
    totals = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return series_counts.groupBy("src_location_id").agg(*totals)


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate station ids and country codes, which cause join fan-out, and count the affected readings.

    ``n_variants`` above 1 means the duplicate records conflict, so the enriched copies of a reading also differ.
    """
    stations = read_stations(spark, data_dir)
    by_station = (
        filter_valid(read_raw(spark, data_dir))
        .groupBy("location_id")
        .agg(F.count("*").alias("n_readings"))
    )
    by_country = (
        by_station.join(station_countries(stations), "location_id")
        .groupBy("country_code")
        .agg(F.sum("n_readings").alias("n_readings"))
    )
    return _find_duplicate_keys(
        "stations",
        stations,
        "location_id",
        ["country_code", "provider_name", "is_monitor"],
        by_station,
    ).unionByName(
        _find_duplicate_keys(
            "countries",
            read_countries(spark, data_dir),
            "country_code",
            ["country_name"],
            by_country,
        )
    )


def _find_duplicate_keys(
    table: str, df: DataFrame, key: str, content: list[str], reading_counts: DataFrame
) -> DataFrame:
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.struct(*content)).alias("n_variants"),
    )
    return (
        key_counts.filter(F.col("n_records") > 1)
        .join(reading_counts, key, "left")
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_text"),
            "n_records",
            "n_variants",
            F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        )
    )


def provider_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the value distribution for each provider and pollutant.

    Detects feeds that change units or fill gaps with a constant, which can pass every range check.
    ``ks_distance`` is a fraction of the readings, and ``area_distance`` is their mean shift in µg/m³.
    """
    keys = ["provider_name", "parameter", "reading_month"]
    month = F.col("reading_month")
    count = F.col("count")
    readings = concentration_readings(read_raw(spark, data_dir)).withColumn(
        "reading_month", utc_month("datetime")
    )
    readings = readings.select("location_id", "parameter", "reading_month", "value")
    with_provider = lookup(
        readings, station_providers(read_stations(spark, data_dir)), ["location_id"]
    )
    # Emit each count twice: once for its own month and once as the baseline for the next month.
    stacked = F.stack(
        F.lit(2), month, count, 0 * count, F.add_months(month, 1), 0 * count, count
    )
    monthly_columns = stacked.alias("reading_month", "n_readings", "n_previous")
    counts = (
        with_provider.groupBy(*keys, "value")
        .count()
        .select("provider_name", "parameter", "value", monthly_columns)
    )
    return distribution_distances(counts, keys, "n_readings", "n_previous")
