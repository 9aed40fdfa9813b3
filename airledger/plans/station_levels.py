"""Station-level pollution statistics and time series. Days and hours are in UTC."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import count_distinct_hours_of_day, hour_start, utc_date
from airledger.operators.asof import asof_join
from airledger.operators.cleaning import (
    add_calendar,
    concentration_readings,
    station_readings,
    filter_valid_time,
)
from airledger.operators.crowding import apply_by_skew
from airledger.operators.outliers import TOLERANCE
from airledger.operators.quantiles import GROUP_SIZE_COLUMN, group_medians
from airledger.operators.series import (
    STATION_SERIES_KEYS,
    complete_days,
    fill_gaps,
    hourly_matrix,
    hourly_means,
)
from airledger.operators.trends import daily_trends
from airledger.rules import POLLUTANTS
from airledger.sources.landing import read_raw

# Valid air temperature range in °C. Sub-zero temperatures are valid, although cleaning drops negative values.
COLDEST, HOTTEST = -60.0, 60.0


def daily_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading and hour counts, mean, min, max and exact median per station, pollutant, units and day.

    Readings from all of a station's sensors are aggregated with equal weight. Different units are grouped
    separately, not converted.
    """
    keys = [*STATION_SERIES_KEYS, "units", "reading_date"]
    statistics = {
        "n_hours": count_distinct_hours_of_day("datetime"),
        "mean_value": F.avg("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }

    def aggregate_daily(raw: DataFrame, is_skewed: bool) -> DataFrame:
        readings = station_readings(raw).withColumn(
            "reading_date", utc_date("datetime")
        )
        aggregates = [statistic.alias(name) for name, statistic in statistics.items()]
        return group_medians(
            readings, keys, "value", "median_value", *aggregates, crowded=is_skewed
        )

    daily_stats = apply_by_skew(
        read_raw(spark, data_dir), "location_id", aggregate_daily
    )
    return daily_stats.select(
        *keys, F.col(GROUP_SIZE_COLUMN).alias("n_readings"), *statistics, "median_value"
    )


def hourly_pollutant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per station and hour, with a column for each pollutant's mean in µg/m³.

    The wide format suits modelling and plotting. A pollutant without a reading in that hour is null.
    """
    matrix = hourly_matrix(
        concentration_readings(read_raw(spark, data_dir)),
        POLLUTANTS,
        F.count("*").alias("n_readings"),
    )
    return matrix.select(
        "location_id",
        hour_start(F.col("hour")).alias("hour_start"),
        *POLLUTANTS,
        "n_readings"
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: str, max_hours: int = 3
) -> DataFrame:
    """Return hourly means per station and pollutant, linearly interpolating gaps of up to ``max_hours``.

    Many time-series methods need a value for every hour. Interpolated hours are flagged as ``filled``;
    longer gaps are left entirely unfilled.
    """
    series = fill_gaps(
        hourly_means(concentration_readings(read_raw(spark, data_dir))),
        STATION_SERIES_KEYS,
        max_hours,
    )
    return series.select(
        *STATION_SERIES_KEYS,
        hour_start(F.col("hour")).alias("hour_start"),
        "value",
        "filled"
    )


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday means per station and pollutant. A low ``ratio`` suggests traffic emissions."""
    is_weekend = F.col("is_weekend")
    value = F.col("value")
    means = (
        add_calendar(concentration_readings(read_raw(spark, data_dir)))
        .groupBy(*STATION_SERIES_KEYS)
        .agg(
            F.count_if(~is_weekend).alias("n_weekday"),
            F.count_if(is_weekend).alias("n_weekend"),
            F.avg(F.when(~is_weekend, value)).alias("weekday_mean"),
            F.avg(F.when(is_weekend, value)).alias("weekend_mean"),
        )
    )
    return means.withColumn("ratio", F.try_divide("weekend_mean", "weekday_mean"))


def pollutant_correlations(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly means per station and pollutant pair; null if either is constant.

    Pollutants from the same source are correlated, so the result indicates the emission sources near a
    station. Pairs with fewer than ``min_hours`` overlapping hours are dropped.
    """
    pair_structs = [
        F.struct(
            F.lit(pair_index).alias("pair"),
            F.col(first).alias("a"),
            F.col(second).alias("b"),
        )
        for pair_index, (first, second) in enumerate(
            combinations(sorted(POLLUTANTS), 2)
        )
    ]
    pair_names = F.get(
        F.lit([list(pair) for pair in combinations(sorted(POLLUTANTS), 2)]), "pair"
    )
    matrix = hourly_matrix(
        concentration_readings(read_raw(spark, data_dir)), POLLUTANTS
    )
    paired_means = matrix.select(
        "location_id", F.inline(F.array(*pair_structs))
    ).dropna(subset=["a", "b"])
    has_variance = (
        F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")) >= TOLERANCE
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        paired_means.groupBy("location_id", "pair")
        .agg(
            F.count("*").alias("n_hours"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .select(
            "location_id",
            pair_names[0].alias("parameter_a"),
            pair_names[1].alias("parameter_b"),
            "n_hours",
            "correlation",
        )
    )


def attach_temperature(
    spark: SparkSession, data_dir: str, max_age_hours: int = 3
) -> DataFrame:
    """As-of join pollutant readings to their station's latest temperature, at most ``max_age_hours`` old.

    Temperature affects both pollution and the bias of low-cost sensors. It is read from the raw rows to
    preserve sub-zero values. Unmatched readings are kept, with null temperature columns.
    """
    is_temperature = (F.col("parameter") == "temperature") & (F.col("units") == "c")

    def join_temperature(raw: DataFrame, is_skewed: bool) -> DataFrame:
        readings = station_readings(raw).select(
            "location_id", "sensors_id", "datetime", "parameter", "value"
        )
        temperatures = filter_valid_time(
            raw.filter(is_temperature & F.col("value").between(COLDEST, HOTTEST))
        )
        temperatures = temperatures.dropna(subset="location_id")
        return asof_join(
            readings,
            temperatures,
            ["location_id"],
            "temperature",
            max_age_hours,
            crowded=is_skewed,
        )

    return apply_by_skew(read_raw(spark, data_dir), "location_id", join_temperature)


def station_trends(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Estimate the trend per station and pollutant from the daily means of complete days.

    The slope is the median over all pairs of days (Theil-Sen) and Kendall's ``tau`` is rank-based, so both
    are robust to outliers such as a smog episode or a day of faulty readings. Seasonality is not removed.
    """
    daily_means = complete_days(
        hourly_means(concentration_readings(read_raw(spark, data_dir))),
        STATION_SERIES_KEYS,
    )
    return daily_trends(daily_means, STATION_SERIES_KEYS, min_days)
