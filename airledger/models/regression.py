"""Ridge regression on log-transformed pollutant levels.

Pollution varies multiplicatively, and single readings can be extreme outliers. On a log scale these do
not dominate least squares, and the prediction is close to the median, which minimizes absolute error.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY
from airledger.operators.joins import lookup

# Cap on log-scale corrections: a level is scaled by at most e to this power.
_MAX_LOG_CORRECTION = 5.0

# A level that doubles or halves from one hour to the next is more often a sensor glitch than a real plume.
_SPIKE_THRESHOLD = math.log(2)


def first_hour(day: date) -> int:
    """Return the epoch hour at which a UTC date begins."""
    return (day - date(1970, 1, 1)).days * HOURS_PER_DAY


def cyclical_features(value: Column, period: float, prefix: str) -> dict[str, Column]:
    """Encode ``value`` as sine and cosine features, which together fit a cycle of ``period`` at any phase."""
    angle = value * (2 * math.pi / period)
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}


def or_zero(feature: Column) -> Column:
    """Replace nulls in a feature with the neutral value 0."""
    return F.coalesce(feature, F.lit(0.0))


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` between ``-limit`` and ``limit``."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def spike_features(jump: Column) -> dict[str, Column]:
    """Build features for the part of a jump in log level that is too large for weather to explain."""
    jump = or_zero(jump)
    return {
        "spike": F.greatest(jump - _SPIKE_THRESHOLD, F.lit(0.0)),
        "dip": F.least(jump + _SPIKE_THRESHOLD, F.lit(0.0)),
    }


def corrected_level(log_level: Column, correction: Column) -> Column:
    """Apply the clamped correction and invert ``log1p``, returning a finite, non-negative level."""
    return F.greatest(
        F.expm1(log_level + clamp(correction, _MAX_LOG_CORRECTION)), F.lit(0.0)
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: ``weights`` by feature column, the ``intercept``, and the training RMSE as ``error``."""

    weights: Mapping[str, float]
    intercept: float = 0.0
    error: float = 1.0

    def prediction(self) -> Column:
        """Return the prediction as a plain column expression."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], prior_examples: int = 10
) -> LinearModel:
    """Fit a ridge regression on ``target`` using the single-pass normal equations solver.

    The penalty acts roughly like ``prior_examples`` pseudo-observations with a target of 0, so it only
    matters for small training sets. ``target`` should be the residual from a reasonable baseline.
    """
    n_examples = train_df.count()
    if n_examples <= len(feature_cols):
        return LinearModel({})
    vectors_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol="target", solver="normal", regParam=prior_examples / n_examples
    ).fit(vectors_df)
    weights = dict(zip(feature_cols, map(float, model.coefficients), strict=True))
    return LinearModel(weights, model.intercept, model.summary.rootMeanSquaredError)


def with_station_correction(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    prior_hours: int = 24,
) -> DataFrame:
    """Add the predicted ``correction`` to ``df``: a global model plus a per-station offset.

    The offset is the station's mean residual, shrunk towards 0 as if it had ``prior_hours`` extra
    examples with zero residual. A station with no training data uses the global model alone.
    """
    global_prediction = fit(train_df, feature_cols).prediction()
    offsets_df = train_df.groupBy("location_id").agg(
        (
            F.sum(F.col("target") - global_prediction) / (F.count("*") + prior_hours)
        ).alias("_offset")
    )
    corrected_df = lookup(df, offsets_df, ["location_id"]).withColumn(
        "correction", global_prediction + or_zero(F.col("_offset"))
    )
    return corrected_df.drop("_offset")
