"""Score how likely each sensor-day is to reflect an instrument fault rather than real pollution.

Real pollution is correlated: the station's other pollutants and nearby sensors rise with it. A day's
level is therefore predicted from the seasonal mean, the sensor's own bias and each of those two
references. Agreement with either reference is enough, so a faulty reference cannot flag a healthy
sensor that the other one confirms. Three more symptoms need no reference: a stuck value, a one-hour
spike, and readings rejected during cleaning.
"""

import math
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY
from airledger.functions.geo import grid_index
from airledger.functions.quality import rejection_reason
from airledger.functions.units import convert_to_micrograms
from airledger.models.regression import clamp, corrected_level, or_zero
from airledger.operators.cleaning import filter_valid_time
from airledger.operators.joins import lookup
from airledger.operators.series import hourly_slots
from airledger.rules import POLLUTANTS
from airledger.runtime import materialize

_SENSOR_KEYS = ["sensors_id", "location_id", "parameter"]
_CELLS_PER_DEGREE = 2

# Days with fewer hours of data give unreliable estimates of level and shape.
_MIN_HOURS = 6

# Shrink each sensor's bias towards zero, as if it had this many extra days at the seasonal mean.
_PRIOR_DAYS = 1

# Reference anomalies are clamped to this magnitude, on the log scale.
_MAX_REFERENCE_ANOMALY = 2.0

_REFERENCE_COLUMNS = ("at_station", "nearby")

# Lower bound on standard deviation estimates, on the log scale.
_MIN_SPREAD = 0.05

# Low-resolution instruments repeat values by chance. The estimated repeat probability is clamped to this range.
_MIN_REPEAT_CHANCE, _MAX_REPEAT_CHANCE = 0.05, 0.5

# Scores below this limit are normal. A day whose readings are all rejected gets the certain-fault score.
_NORMAL_SCORE_LIMIT = 3.0
_CERTAIN_FAULT_SCORE = 10.0


def daily_sensor_features(raw: DataFrame) -> DataFrame:
    """Compute features per sensor and UTC day from hourly means in µg/m³.

    ``level`` and ``peak`` are the ``log1p`` of the median and maximum. ``repeat_share`` is the fraction
    of hours equal to the previous hour, and ``n_repeats`` is the longest run of such hours.
    """
    readings = filter_valid_time(
        raw.filter(F.col("parameter").isin(*POLLUTANTS)).dropna(subset=_SENSOR_KEYS)
    )
    flagged = readings.withColumn(
        "rejected", rejection_reason().isNotNull()
    ).withColumn("value", F.when(~F.col("rejected"), convert_to_micrograms()))
    days = hourly_slots(
        flagged,
        _SENSOR_KEYS,
        F.avg(F.col("rejected").cast("int")).alias("rejected_share"),
    )
    slots, values = F.col("slots"), F.col("values")
    repeat_flags = F.transform(
        slots,
        lambda value, slot: F.when(value == F.get(slots, slot - 1), "=").otherwise(" "),
    )
    run_lengths = F.transform(
        F.split(F.array_join(repeat_flags, ""), " "), lambda run: F.length(run)
    )
    return days.withColumns(
        {"values": F.sort_array(F.array_compact(slots)), "runs": run_lengths}
    ).select(
        *_SENSOR_KEYS,
        "reading_date",
        "rejected_share",
        F.size(values).alias("n_hours"),
        F.log1p(F.get(values, (F.size(values) / 2).cast("int"))).alias("level"),
        F.log1p(F.array_max(values)).alias("peak"),
        F.try_divide(F.aggregate("runs", F.lit(0), add), F.size(values)).alias(
            "repeat_share"
        ),
        F.array_max("runs").alias("n_repeats"),
    )


def _with_anomaly(days: DataFrame) -> DataFrame:
    """Add the ``normal`` baseline per pollutant, month and sensor, the day's ``anomaly``, and ``repeat_chance``."""
    days = days.withColumn("month", F.month("reading_date"))
    seasonal_means = days.groupBy("parameter", "month").agg(
        F.avg("level").alias("seasonal")
    )
    days = lookup(days, seasonal_means, ["parameter", "month"], "inner")
    shrinkage_factor = F.count("level") / (F.count("level") + _PRIOR_DAYS)
    sensor_bias = shrinkage_factor * F.percentile_approx(
        F.col("level") - F.col("seasonal"), 0.5
    )
    repeat_share = F.greatest(
        F.percentile_approx("repeat_share", 0.5), F.lit(_MIN_REPEAT_CHANCE)
    )
    repeat_chance = F.least(repeat_share, F.lit(_MAX_REPEAT_CHANCE))
    days = days.join(
        days.groupBy(*_SENSOR_KEYS).agg(
            sensor_bias.alias("habit"), repeat_chance.alias("repeat_chance")
        ),
        _SENSOR_KEYS,
    )
    baseline = F.col("seasonal") + F.col("habit")
    return days.withColumns({"normal": baseline, "anomaly": F.col("level") - baseline})


def _with_reference_anomalies(days: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the mean anomaly of the station's other sensors, and of nearby sensors for the same pollutant.

    Nearby means in the same or an adjacent half-degree grid cell. Both are leave-one-out means computed
    from group totals, which avoids a pairwise self-join. They are null if there is no other sensor.
    """
    grid_cols = {
        "row": grid_index(F.col("lat"), _CELLS_PER_DEGREE),
        "col": grid_index(F.col("lon"), _CELLS_PER_DEGREE),
    }
    station_cells = positions.withColumns(grid_cols).select("location_id", *grid_cols)
    clamped_anomaly = F.when(
        F.col("anomaly").isNotNull(), clamp(F.col("anomaly"), _MAX_REFERENCE_ANOMALY)
    )
    days = materialize(
        lookup(days, station_cells, ["location_id"]).withColumn(
            "testimony", clamped_anomaly
        )
    )

    aggregates = [F.sum("testimony").alias("total"), F.count("testimony").alias("n")]
    station_keys = ["location_id", "reading_date"]
    region_keys = ["parameter", "reading_date", *grid_cols]
    region_totals = days.groupBy(*region_keys).agg(*aggregates)
    for axis in grid_cols:
        region_totals = region_totals.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    region_totals = region_totals.groupBy(*region_keys).agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )

    leave_one_out_mean = F.try_divide(
        F.col("total") - F.col("testimony"), F.col("n") - 1
    )
    station_totals = days.groupBy(*station_keys).agg(*aggregates)
    days = (
        lookup(days, station_totals, station_keys)
        .withColumn("at_station", leave_one_out_mean)
        .drop("total", "n")
    )
    return (
        lookup(days, region_totals, region_keys)
        .withColumn("nearby", leave_one_out_mean)
        .drop("total", "n")
    )


def _with_explained_anomaly(days: DataFrame) -> DataFrame:
    """Add ``explained``, the anomaly predicted by the best-matching reference, or null if there is no reference.

    Each pollutant's slope against each reference is fitted by least squares with no intercept.
    """
    slopes = days.groupBy("parameter").agg(
        *[
            F.try_divide(
                F.sum(F.col("testimony") * F.col(name)), F.sum(F.col(name) ** 2)
            ).alias(f"{name}_slope")
            for name in _REFERENCE_COLUMNS
        ]
    )

    def predict_with_error(reference: str) -> Column:
        prediction = F.col(reference) * F.col(f"{reference}_slope")
        return F.when(
            prediction.isNotNull(),
            F.struct(F.abs(F.col("anomaly") - prediction), prediction.alias("account")),
        )

    best_prediction = F.least(*map(predict_with_error, _REFERENCE_COLUMNS))
    return lookup(days, slopes, ["parameter"]).select(
        *days.columns, best_prediction["account"].alias("explained")
    )


def _robust_stddev(column: str) -> Column:
    """Return an aggregate expression that estimates the standard deviation from the interquartile range."""
    quartiles = F.percentile_approx(column, [0.25, 0.75])
    return F.greatest((quartiles[1] - quartiles[0]) / 1.349, F.lit(_MIN_SPREAD))


def score_faults(days: DataFrame, positions: DataFrame) -> DataFrame:
    """Return a ``fault_score`` and ``symptom`` per sensor-day, with the ``observed`` and ``expected`` µg/m³.

    ``days`` is the output of ``daily_sensor_features``. The score is comparable to a z-score: a day
    scoring below 3 is normal and has a null symptom.
    """
    days = _with_explained_anomaly(
        materialize(
            _with_reference_anomalies(_with_anomaly(materialize(days)), positions)
        )
    )
    explained = or_zero(F.col("explained"))
    days = days.withColumns(
        {
            "witnessed": F.col("explained").isNotNull(),
            "unexplained": F.col("anomaly") - explained,
            "rise": F.col("peak") - F.col("level"),
        }
    )
    has_enough_hours = F.col("n_hours") >= _MIN_HOURS
    scales = (
        days.filter(has_enough_hours)
        .groupBy("parameter", "witnessed")
        .agg(
            _robust_stddev("unexplained").alias("level_spread"),
            F.percentile_approx("rise", 0.5).alias("usual_rise"),
            _robust_stddev("rise").alias("rise_spread"),
        )
    )
    # Negative log-probability that a run of repeats this long starts at any hour of the day.
    neg_log_prob = -F.col("n_repeats") * F.log("repeat_chance") - math.log(
        HOURS_PER_DAY
    )
    symptom_scores = {
        "unexplained_level": F.when(
            has_enough_hours, F.abs("unexplained") / F.col("level_spread")
        ),
        "spike": F.when(
            has_enough_hours,
            (F.col("rise") - F.col("usual_rise")) / F.col("rise_spread"),
        ),
        "stuck": F.sqrt(2 * F.greatest(neg_log_prob, F.lit(0.0))),
        "rejected_readings": _CERTAIN_FAULT_SCORE * F.col("rejected_share"),
    }
    top_symptom = F.greatest(
        *[
            F.struct(score.alias("score"), F.lit(name).alias("name"))
            for name, score in symptom_scores.items()
        ]
    )
    return lookup(days, materialize(scales), ["parameter", "witnessed"]).select(
        *_SENSOR_KEYS,
        "reading_date",
        F.expm1("level").alias("observed"),
        F.when(
            F.col("level").isNotNull(), corrected_level(F.col("normal"), explained)
        ).alias("expected"),
        top_symptom["score"].alias("fault_score"),
        F.when(top_symptom["score"] >= _NORMAL_SCORE_LIMIT, top_symptom["name"]).alias(
            "symptom"
        ),
    )
