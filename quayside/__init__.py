"""Quayside: merchandise-trade statistics on Spark, from customs archives to reports and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle functions that run in Python workers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
