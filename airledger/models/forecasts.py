"""Day-ahead forecasts of pollutant levels from each station's own history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY, epoch_hour_to_hour_of_day
from airledger.functions.quality import exceeds
from airledger.models.regression import (
    corrected_level,
    cyclical_features,
    first_hour,
    fit,
    or_zero,
    spike_features,
)
from airledger.operators.series import complete_days
from airledger.runtime import materialize

# With this slope the logistic function is within 0.01 of the standard normal CDF.
_PROBIT_TO_LOGIT_SCALE = 1.702
_MIN_ERROR = 0.05

# Hours and stations that share the same weather are highly correlated, so a strong prior is needed.
_PRIOR_DAYS = 60
# Tuned on historical data only, by training up to June 2023 and validating on July to October: the
# largest penalty whose error ratio was within 0.005 of the best.
_PRIOR_HOURS = 15 * HOURS_PER_DAY


def _weekend_indicator(day: Column) -> Column:
    return F.dayofweek(day).isin(1, 7).cast("double")


def forecast_day_ahead(hourly_df: DataFrame, cutoff: date) -> DataFrame:
    """Return ``observed``, ``day_before`` and ``predicted`` per station and ``hour`` from ``cutoff`` on.

    Only covers hours that also had a value 24 hours earlier. All input readings lag by at least 24 hours.
    """
    station_window = Window.partitionBy("location_id").orderBy("hour")
    hour, log_level = F.col("hour"), F.col("level")

    def rolling_mean(start: int, end: int = -HOURS_PER_DAY) -> Column:
        return F.avg(log_level).over(station_window.rangeBetween(start, end))

    history_df = hourly_df.withColumn("level", F.log1p("value")).withColumns(
        {
            "day_before": F.max("value").over(station_window.rangeBetween(-24, -24)),
            "last_day": rolling_mean(-47),
            "last_hours": rolling_mean(-26),
            "hours_before": rolling_mean(-26, -25),
            "usual": rolling_mean(Window.unboundedPreceding),
        }
    )
    baseline = (F.col("last_day") + F.col("last_hours")) / 2
    lagged_level = F.log1p("day_before")
    features = {
        "base": baseline,
        "same_hour": lagged_level - baseline,
        "trend": F.col("last_hours") - baseline,
        "from_usual": F.col("usual") - baseline,
        **spike_features(lagged_level - F.col("hours_before")),
        "weekend_change": _weekend_indicator(F.col("reading_date"))
        - _weekend_indicator(F.date_sub("reading_date", 1)),
        **cyclical_features(epoch_hour_to_hour_of_day(hour), HOURS_PER_DAY, "day"),
        **cyclical_features(
            epoch_hour_to_hour_of_day(hour), HOURS_PER_DAY / 2, "half_day"
        ),
    }
    features_df = materialize(
        history_df.dropna(subset="day_before").withColumns(
            {**features, "target": log_level - baseline}
        )
    )
    model = fit(
        features_df.filter(hour < first_hour(cutoff)), list(features), _PRIOR_HOURS
    )
    return features_df.filter(hour >= first_hour(cutoff)).select(
        "location_id",
        "hour",
        F.col("value").alias("observed"),
        "day_before",
        corrected_level(baseline, model.prediction()).alias("predicted"),
    )


def predict_exceedance_probabilities(
    hourly_df: DataFrame, limit: float, cutoff: date
) -> DataFrame:
    """Return ``exceeded`` and its ``probability`` for each complete day from ``cutoff`` on that follows a complete day.

    The model regresses on the daily mean, so every training day contributes, not only the few above the
    limit. The probability is the chance that the prediction plus its error exceeds the limit.
    """
    log_level = F.log1p("value")
    hour_of_day = epoch_hour_to_hour_of_day(F.col("hour"))
    daily_aggs = {
        "typical": F.avg(log_level),
        "evening": F.avg(F.when(hour_of_day >= 18, log_level)),
        "night": F.avg(F.when(hour_of_day >= 22, log_level)),
    }
    daily_df = complete_days(
        hourly_df,
        ["location_id"],
        *[agg.alias(name) for name, agg in daily_aggs.items()],
    )
    station_window = Window.partitionBy("location_id").orderBy(
        F.unix_date("reading_date")
    )
    history_df = daily_df.withColumns(
        {
            "previous_date": F.lag("reading_date").over(station_window),
            "usual": F.avg("typical").over(
                station_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            **{f"last_{name}": F.lag(name).over(station_window) for name in daily_aggs},
        }
    )
    day = F.col("reading_date")
    baseline = F.coalesce("last_evening", "last_typical")
    features = {
        "base": baseline,
        **{
            f"from_{name}": or_zero(F.col(name) - baseline)
            for name in ("last_typical", "last_night", "usual")
        },
        "weekend_change": _weekend_indicator(day)
        - _weekend_indicator(F.col("previous_date")),
    }
    consecutive_days_df = history_df.filter(F.datediff(day, "previous_date") == 1)
    features_df = materialize(
        consecutive_days_df.withColumns(
            {**features, "target": F.log1p("day_mean") - baseline}
        )
    )
    model = fit(features_df.filter(day < cutoff), list(features), _PRIOR_DAYS)
    z_score = (baseline + model.prediction() - F.log1p(F.lit(limit))) / max(
        model.error, _MIN_ERROR
    )
    return features_df.filter(day >= cutoff).select(
        "location_id",
        "reading_date",
        exceeds("day_mean", limit).alias("exceeded"),
        (1 / (1 + F.exp(-_PROBIT_TO_LOGIT_SCALE * z_score))).alias("probability"),
    )
