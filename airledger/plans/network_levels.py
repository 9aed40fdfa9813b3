"""Country-level and network-wide pollution aggregates. Days and hours are in UTC.

Readings are pre-aggregated per station before joining the catalogue, so high-volume stations do not
skew the joins. A station listed under two countries in the catalogue counts in both.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import utc_date, utc_month
from airledger.operators.cleaning import (
    add_calendar,
    concentration_readings,
    filter_valid,
)
from airledger.operators.dimensions import station_countries
from airledger.operators.enrichment import enrich
from airledger.operators.levels import adjusted_levels
from airledger.operators.series import STATION_SERIES_KEYS, hourly_means
from airledger.rules import DEFAULT_YEAR, POLLUTANTS
from airledger.sources.landing import read_countries, read_raw, read_stations

_COUNTRY_SERIES = ["country_code", "parameter"]


def _join_countries(station_stats: DataFrame, data_dir: str) -> DataFrame:
    return station_stats.join(
        station_countries(read_stations(station_stats.sparkSession, data_dir)),
        "location_id",
    )


def country_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean per country and pollutant, with its 1-month and 12-month lags.

    Stations are weighted equally by averaging their monthly means, so one that reports every minute does
    not dominate. A lag is null if that month has no readings.
    """
    readings = concentration_readings(read_raw(spark, data_dir)).withColumn(
        "reading_month", utc_month("datetime")
    )
    station_means = readings.groupBy(*STATION_SERIES_KEYS, "reading_month").agg(
        F.avg("value").alias("value")
    )
    monthly_means = (
        _join_countries(station_means, data_dir)
        .groupBy(*_COUNTRY_SERIES, "reading_month")
        .agg(F.count("*").alias("n_stations"), F.avg("value").alias("mean_value"))
    )
    window = Window.partitionBy(*_COUNTRY_SERIES).orderBy(
        F.year("reading_month") * 12 + F.month("reading_month")
    )
    return monthly_means.withColumns(
        {
            "prev_month_mean": F.max("mean_value").over(window.rangeBetween(-1, -1)),
            "prev_year_mean": F.max("mean_value").over(window.rangeBetween(-12, -12)),
        }
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean concentration per country and pollutant by day of week and hour of day.

    This is the baseline for deciding whether a given hour is anomalous. Sunday is day 1.
    """
    time_keys = ["day_of_week", "hour_of_day"]
    station_stats = (
        add_calendar(concentration_readings(read_raw(spark, data_dir)))
        .groupBy(*STATION_SERIES_KEYS, *time_keys)
        .agg(F.count("*").alias("n_readings"), F.sum("value").alias("total"))
    )
    return (
        _join_countries(station_stats, data_dir)
        .groupBy(*_COUNTRY_SERIES, *time_keys)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("*").alias("n_stations"),
            (F.sum("total") / F.sum("n_readings")).alias("mean_value"),
        )
    )


def country_provider_rollup(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Roll up a year's enriched rows per pollutant and units at the ``provider``, ``country`` and ``all`` levels.

    A null country code or provider forms its own group; the ``level`` column distinguishes it from a subtotal.
    """
    raw = read_raw(spark, data_dir).filter(
        (F.col("src_year") == year) & F.col("parameter").isin(*POLLUTANTS)
    )
    station_stats = (
        filter_valid(raw)
        .groupBy(*STATION_SERIES_KEYS, "units")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("value").alias("total"),
            F.max("value").alias("max_value"),
        )
    )
    enriched = enrich(
        station_stats, read_stations(spark, data_dir), read_countries(spark, data_dir)
    )
    keys = ["parameter", "units", "country_code", "provider_name"]
    level = F.when(F.grouping("country_code") == 1, "all").when(
        F.grouping("provider_name") == 1, "country"
    )
    totals = enriched.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        level.otherwise("provider").alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("location_id").alias("n_stations"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_value"),
        F.max("max_value").alias("max_value"),
    )
    return totals.select(
        *keys[:2], "level", *keys[2:], "n_rows", "n_stations", "mean_value", "max_value"
    )


def most_polluted_stations(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    places: int = 10,
    min_hours: int = 24,
) -> DataFrame:
    """Return the top ``places`` stations per country and pollutant by annual mean of hourly values.

    A station needs at least ``min_hours`` hours of data to be ranked. Means are compared to six decimal
    places, and ties go to the smaller ``location_id``.
    """
    readings = concentration_readings(read_raw(spark, data_dir)).filter(
        F.year(utc_date("datetime")) == year
    )
    station_means = (
        hourly_means(readings)
        .groupBy(*STATION_SERIES_KEYS)
        .agg(F.count("*").alias("n_hours"), F.avg("value").alias("mean_value"))
    )
    window = Window.partitionBy(*_COUNTRY_SERIES).orderBy(
        F.round("mean_value", 6).desc(), "location_id"
    )
    # Spark pushes the rank limit down, so each task shuffles only its top rows per group for this window.
    return (
        _join_countries(station_means.filter(F.col("n_hours") >= min_hours), data_dir)
        .select(
            *_COUNTRY_SERIES,
            F.row_number().over(window).alias("place"),
            "location_id",
            "n_hours",
            "mean_value"
        )
        .filter(F.col("place") <= places)
    )


def station_adjusted_levels(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Estimate a daily level per pollutant, adjusted for station fixed effects.

    A simple mean confounds changes in air quality with changes in which stations are reporting. It is
    included as ``raw_mean`` for comparison.
    """
    readings = concentration_readings(read_raw(spark, data_dir)).withColumn(
        "reading_date", utc_date("datetime")
    )
    daily_means = readings.groupBy(*STATION_SERIES_KEYS, "reading_date").agg(
        F.avg("value").alias("day_mean")
    )
    return adjusted_levels(daily_means, passes)
