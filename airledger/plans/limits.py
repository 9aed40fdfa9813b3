"""Station compliance with European air-quality limits. Concentrations are in µg/m³, days and hours in UTC."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY, epoch_hour_to_hour_of_day
from airledger.functions.quality import exceeds, lookup_by_parameter
from airledger.operators.cleaning import concentration_readings
from airledger.operators.series import (
    STATION_SERIES_KEYS,
    complete_days,
    consecutive_runs,
    hourly_means,
    hourly_slots,
)
from airledger.sources.landing import read_raw

PM10_DAILY_LIMIT = 50.0
PM10_DAYS_ALLOWED = 35
PM25_DAILY_LIMIT = 25.0
OZONE_TARGET = 120.0
ANNUAL_LIMITS = {"pm25": 25.0, "pm10": 40.0, "no2": 40.0}

# Minimum data capture (fraction of the year's hours with data) for a valid annual mean.
MIN_CAPTURE = 0.9

# Maps each gas to (hourly limit, allowed exceedance hours per year).
HOURLY_LIMITS = {"no2": (200.0, 18), "so2": (350.0, 24)}

# AOT40 accumulates ozone above 40 ppb from May to July, between 08:00 and 20:00 CET (UTC+1).
AOT40_THRESHOLD = 80.0
AOT40_MONTHS = (5, 6, 7)
AOT40_DAYS = 92
AOT40_UTC_HOURS = range(7, 19)
AOT40_TARGET = 18_000.0

# Upper bounds of air quality index levels 1 (good) to 5 (very poor). Higher values are level 6 (extremely poor).
INDEX_BOUNDS = {
    "pm25": (10, 20, 25, 50, 75),
    "pm10": (20, 40, 50, 100, 150),
    "no2": (40, 90, 120, 230, 340),
    "o3": (50, 100, 130, 240, 380),
    "so2": (100, 200, 350, 500, 750),
}


def _read_hourly_means(spark: SparkSession, data_dir: str, parameter: str) -> DataFrame:
    return hourly_means(
        concentration_readings(read_raw(spark, data_dir), [parameter]), ["location_id"]
    )


def pm10_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days above the daily pm10 limit per station and year, and check the annual allowance.

    A day is complete if it has at least 18 hourly values, and its mean is the average of those values.
    Incomplete days are excluded from all outputs.
    """
    daily_means = complete_days(
        _read_hourly_means(spark, data_dir, "pm10"), ["location_id"]
    )
    annual_stats = daily_means.groupBy(
        "location_id", F.year("reading_date").alias("reading_year")
    ).agg(
        F.count("*").alias("n_days"),
        F.count_if(exceeds("day_mean", PM10_DAILY_LIMIT)).alias("n_exceedances"),
        F.max("day_mean").alias("worst_day_mean"),
    )
    return annual_stats.withColumn(
        "over_allowance", F.col("n_exceedances") > PM10_DAYS_ALLOWED
    )


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum eight-hour rolling mean of ozone per station and day.

    A window needs at least six hourly values. It is assigned to the day of its last hour, so a day's
    first windows include hours from the previous evening.
    """
    window_8h = Window.partitionBy("location_id").orderBy("hour").rangeBetween(-7, 0)
    rolling_means = _read_hourly_means(spark, data_dir, "o3").withColumns(
        {
            "n_hours": F.count("*").over(window_8h),
            "mean": F.avg("value").over(window_8h),
        }
    )
    by_station_day = rolling_means.filter(F.col("n_hours") >= 6).groupBy(
        "location_id", "reading_date"
    )
    daily_max = by_station_day.agg(
        F.count("*").alias("n_windows"), F.max("mean").alias("max_8h_mean")
    )
    return daily_max.withColumn("exceeds", exceeds("max_8h_mean", OZONE_TARGET))


def pollution_episodes(
    spark: SparkSession, data_dir: str, min_days: int = 2
) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive complete days above the daily pm25 limit.

    Health impact grows with exposure duration, which single-day exceedances do not show. An incomplete
    day ends an episode.
    """
    daily_means = complete_days(
        _read_hourly_means(spark, data_dir, "pm25"), ["location_id"]
    )
    episodes = consecutive_runs(
        daily_means.filter(exceeds("day_mean", PM25_DAILY_LIMIT)),
        ["location_id"],
        F.unix_date("reading_date"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.count("*").alias("n_days"),
        F.max("day_mean").alias("peak_mean"),
    )
    return episodes.filter(F.col("n_days") >= min_days)


def _index_level(mean: Column) -> Column:
    n_bounds_exceeded = {
        parameter: sum((mean > bound).cast("int") for bound in bounds)
        for parameter, bounds in INDEX_BOUNDS.items()
    }
    return 1 + lookup_by_parameter(n_bounds_exceeded)


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily air quality index (1 to 6) from its worst hour, with the dominant pollutant.

    A single index lets the public compare stations with different instruments. Ties between pollutants
    are broken alphabetically.
    """
    daily_slots = hourly_slots(
        concentration_readings(read_raw(spark, data_dir), list(INDEX_BOUNDS)),
        STATION_SERIES_KEYS,
    )
    daily_peaks = daily_slots.withColumn("peak", F.round(F.array_max("slots"), 6))
    worst_pollutant = F.min(
        F.struct((-_index_level(F.col("peak"))).alias("order"), "parameter")
    )
    return daily_peaks.groupBy("location_id", "reading_date").agg(
        (-worst_pollutant["order"]).alias("level"),
        worst_pollutant["parameter"].alias("driver"),
        F.count("*").alias("n_pollutants"),
    )


def annual_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's annual means of pm25, pm10 and no2 against their limits.

    ``verdict`` is ``above`` or ``within``, or ``too_few_hours`` if data capture is below ``MIN_CAPTURE``.
    """
    hourly = hourly_means(
        concentration_readings(read_raw(spark, data_dir), list(ANNUAL_LIMITS))
    )
    annual_stats = hourly.groupBy(
        *STATION_SERIES_KEYS, F.year("reading_date").alias("reading_year")
    ).agg(F.count("*").alias("n_hours"), F.avg("value").alias("annual_mean"))
    capture_rate = F.col("n_hours") / (
        F.dayofyear(F.make_date("reading_year", F.lit(12), F.lit(31))) * HOURS_PER_DAY
    )
    is_above_limit = exceeds("annual_mean", lookup_by_parameter(ANNUAL_LIMITS))
    verdict = (
        F.when(capture_rate < MIN_CAPTURE, "too_few_hours")
        .when(is_above_limit, "above")
        .otherwise("within")
    )
    return annual_stats.withColumns({"capture": capture_rate, "verdict": verdict})


def hourly_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours above the hourly no2 and so2 limits per station and year, and check the annual allowance."""
    limit = lookup_by_parameter(
        {gas: limit for gas, (limit, _) in HOURLY_LIMITS.items()}
    )
    allowance = lookup_by_parameter(
        {gas: hours for gas, (_, hours) in HOURLY_LIMITS.items()}
    )
    hourly = hourly_means(
        concentration_readings(read_raw(spark, data_dir), list(HOURLY_LIMITS))
    )
    annual_stats = hourly.groupBy(
        *STATION_SERIES_KEYS, F.year("reading_date").alias("reading_year")
    ).agg(
        F.count("*").alias("n_hours"),
        F.count_if(exceeds("value", limit)).alias("n_exceedances"),
        F.max("value").alias("worst_hour_mean"),
    )
    return annual_stats.withColumn("over_allowance", F.col("n_exceedances") > allowance)


def ozone_aot40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AOT40, the ozone exposure of vegetation, per station and growing season, in µg/m³ times hours.

    ``aot40`` corrects for missing data by scaling the ``measured`` exposure to all of the season's daylight hours.
    """
    is_daylight = epoch_hour_to_hour_of_day(F.col("hour")).isin(*AOT40_UTC_HOURS)
    hourly = _read_hourly_means(spark, data_dir, "o3").filter(
        F.month("reading_date").isin(*AOT40_MONTHS) & is_daylight
    )
    seasonal_stats = hourly.groupBy(
        "location_id", F.year("reading_date").alias("reading_year")
    ).agg(
        (F.count("*") / (AOT40_DAYS * len(AOT40_UTC_HOURS))).alias("capture"),
        F.sum(F.greatest(F.col("value") - AOT40_THRESHOLD, F.lit(0.0))).alias(
            "measured"
        ),
    )
    aot40 = F.col("measured") / F.col("capture")
    return seasonal_stats.withColumns(
        {"aot40": aot40, "exceeds": exceeds(aot40, AOT40_TARGET)}
    )
