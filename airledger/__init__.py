"""An air-quality warehouse on Spark: load station catalogues and readings, then analyse them."""

import sys

from pyspark import cloudpickle

from airledger.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

# Pickle fetch, list and read task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
