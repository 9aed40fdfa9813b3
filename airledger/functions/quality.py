"""Range checks on a reading's ``parameter`` and ``value`` columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.rules import DEFAULT_RULES, Rules


def lookup_by_parameter(mapping: Mapping[str, Column | float]) -> Column:
    """Look up the row's parameter in ``mapping``. Returns null if there is no match."""
    parameter = F.col("parameter")
    return F.coalesce(
        *[F.when(parameter == name, value) for name, value in mapping.items()],
        F.lit(None)
    )


def max_valid_value(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the maximum valid value for the row's parameter, or null if it has no upper bound.

    A reading with a null parameter could be any pollutant, so the lowest upper bound applies.
    """
    min_ceiling = F.lit(min(rules.ceilings.values(), default=None))
    return (
        F.when(F.col("parameter").isNull(), min_ceiling)
        .otherwise(lookup_by_parameter(rules.ceilings))
        .cast("double")
    )


def above_ceiling(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the value exceeds its upper bound. Never null; NaN exceeds every bound."""
    return F.coalesce(F.col("value") > max_valid_value(rules), F.lit(False))


def rejection_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the row's rejection reason: ``null_value``, ``negative`` or ``above_ceiling``. Null for valid rows."""
    value = F.col("value")
    return (
        F.when(value.isNull(), "null_value")
        .when(value < rules.floor, "negative")
        .when(above_ceiling(rules), "above_ceiling")
    )


def exceeds(mean: Column | str, limit: Column | float) -> Column:
    """Return whether a mean exceeds a limit, rounding first to ignore floating-point error from summation order."""
    return F.round(mean, 6) > limit
