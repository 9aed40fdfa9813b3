"""Clean raw CSV rows into valid, timestamped readings. None of these transformations shuffle.

Rows that are already clean pass through, so these functions also work on the warehouse tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from airledger.functions.clock import parse_instant, utc_date, utc_hour
from airledger.functions.quality import above_ceiling, rejection_reason
from airledger.rules import DEFAULT_RULES, MASS_UNITS, POLLUTANTS, Rules


def drop_negative(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop null values and values below the floor, regardless of parameter."""
    return raw_df.filter(F.col("value") >= rules.floor)


def drop_outliers(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop values above their parameter's ceiling, regardless of units."""
    return raw_df.filter(~above_ceiling(rules))


def filter_valid(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass both range checks, unchanged."""
    return drop_outliers(drop_negative(raw_df, rules), rules)


def rejected(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return exactly the rows that ``filter_valid`` drops, with a rejection ``reason``."""
    return raw_df.withColumn("reason", rejection_reason(rules)).filter(
        F.col("reason").isNotNull()
    )


def _timestamp_column(df: DataFrame) -> Column:
    is_parsed = isinstance(df.schema["datetime"].dataType, TimestampType)
    return F.col("datetime") if is_parsed else parse_instant("datetime")


def parse_time(raw_df: DataFrame) -> DataFrame:
    """Parse ``datetime`` into a timestamp. Unparseable values become null and their rows are kept."""
    return raw_df.withColumn("datetime", _timestamp_column(raw_df))


def filter_valid_time(raw_df: DataFrame) -> DataFrame:
    """Parse ``datetime`` into a timestamp and drop rows where parsing fails."""
    # Predicate pushdown inlines a projected expression into each filter on it, but cannot do so through
    # a generator. Exploding a one-element array ensures that the string is parsed only once.
    parsed_df = raw_df.withColumn(
        "datetime", F.explode(F.array(_timestamp_column(raw_df)))
    )
    return parsed_df.filter(F.col("datetime").isNotNull())


def add_calendar(readings_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the hour, weekday (Sunday is 1), month and weekend flag of the timestamp, in UTC."""
    date = utc_date("datetime")
    return readings_df.withColumns(
        {
            "hour_of_day": utc_hour("datetime"),
            "day_of_week": F.dayofweek(date),
            "month_of_year": F.month(date),
            "is_weekend": F.dayofweek(date).isin(*rules.weekend_days),
        }
    )


def clean(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return valid rows with parsed timestamps and calendar columns. Duplicates and other columns pass through."""
    return add_calendar(parse_time(filter_valid(raw_df, rules)), rules)


def clean_except(
    raw_df: DataFrame, is_exempt: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``clean``, but keep rows matching ``is_exempt`` regardless of their value."""
    is_valid = (F.col("value") >= rules.floor) & ~above_ceiling(rules)
    return add_calendar(parse_time(raw_df.filter(is_valid | is_exempt)), rules)


def pollutant_readings(
    raw_df: DataFrame, parameters: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return valid, timestamped readings of the given parameters, in any units."""
    return filter_valid_time(
        filter_valid(raw_df.filter(F.col("parameter").isin(*parameters)))
    )


def sensor_readings(
    raw_df: DataFrame, parameters: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return pollutant readings with a non-null ``sensors_id``."""
    return pollutant_readings(
        raw_df.filter(F.col("sensors_id").isNotNull()), parameters
    )


def station_readings(
    raw_df: DataFrame, parameters: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return pollutant readings with a non-null ``location_id``."""
    return pollutant_readings(
        raw_df.filter(F.col("location_id").isNotNull()), parameters
    )


def filter_mass_units(raw_df: DataFrame) -> DataFrame:
    """Return the rows reported in µg/m³."""
    return raw_df.filter(F.col("units") == MASS_UNITS)


def concentration_readings(
    raw_df: DataFrame, parameters: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return station readings in µg/m³, which can be averaged together and compared with limits."""
    return station_readings(filter_mass_units(raw_df), parameters)
