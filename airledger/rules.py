"""Filtering and validation rules for the stations and readings loaded into the warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# ISO codes of the 27 EU members, followed by nine other European countries.
EUROPEAN_COUNTRIES = (
    "AT",
    "BE",
    "BG",
    "HR",
    "CY",
    "CZ",
    "DK",
    "EE",
    "FI",
    "FR",
    "DE",
    "GR",
    "HU",
    "IE",
    "IT",
    "LV",
    "LT",
    "LU",
    "MT",
    "NL",
    "PL",
    "PT",
    "RO",
    "SK",
    "SI",
    "ES",
    "SE",
    "NO",
    "CH",
    "GB",
    "IS",
    "RS",
    "BA",
    "ME",
    "MK",
    "AL",
)

# The six regulated pollutants and the maximum valid value for each.
POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")
MAX_VALID_VALUES = {
    "pm25": 1000.0,
    "pm10": 1000.0,
    "no2": 1000.0,
    "o3": 1000.0,
    "so2": 1000.0,
    "co": 10000.0,
}

DEFAULT_YEAR = 2023
MONTHS = tuple(range(1, 13))

# Micrograms per cubic metre, written with the micro sign (U+00B5). Reports compare concentrations in this unit only.
MASS_UNITS = "µg/m³"

# Daily statistics require data for at least 75% of the day's hours.
MIN_HOURS_PER_DAY = 18


@dataclass(frozen=True)
class Rules:
    """Filter settings for a load. Names and codes are matched exactly, so ``PM25`` does not match ``pm25``."""

    countries: tuple[str, ...] = EUROPEAN_COUNTRIES
    pollutants: tuple[str, ...] = POLLUTANTS
    ceilings: Mapping[str, float] = field(default_factory=MAX_VALID_VALUES.copy)
    floor: float = 0.0
    weekend_days: tuple[int, ...] = (1, 7)  # 1 = Sunday, 7 = Saturday


DEFAULT_RULES = Rules()
