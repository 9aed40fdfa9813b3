"""Registry of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger.plans import (
    audits,
    curation,
    geography,
    inventory,
    limits,
    live,
    loading,
    network_levels,
    predictions,
    sensor_health,
    sketches,
    station_levels,
    steps,
    upkeep,
)

_MODULES = (
    loading,
    curation,
    upkeep,
    inventory,
    audits,
    sensor_health,
    station_levels,
    network_levels,
    limits,
    geography,
    sketches,
    live,
    predictions,
    steps,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
