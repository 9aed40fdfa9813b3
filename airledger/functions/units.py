"""Conversion of pollutant readings to micrograms per cubic metre."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.quality import lookup_by_parameter

# Spellings of µg/m³: with the micro sign, with the Greek letter mu, and in ASCII.
MICROGRAM_SPELLINGS = ("µg/m³", "μg/m³", "ug/m3")
MILLIGRAM_SPELLING = "mg/m³"

# µg/m³ per part per billion at 20 °C. Particulate matter has no molar mass, so it has no conversion factor.
MICROGRAMS_PER_PPB = {"no2": 1.91, "o3": 2.00, "so2": 2.66, "co": 1.16}


def convert_to_micrograms() -> Column:
    """Convert the row's ``value`` to µg/m³. Returns null if its ``units`` cannot be converted."""
    units = F.col("units")
    ppb_factor = lookup_by_parameter(MICROGRAMS_PER_PPB)
    factor = (
        F.when(units.isin(*MICROGRAM_SPELLINGS), 1.0)
        .when(units == MILLIGRAM_SPELLING, 1000.0)
        .when(units == "ppb", ppb_factor)
        .when(units == "ppm", ppb_factor * 1000.0)
    )
    return F.col("value") * factor
