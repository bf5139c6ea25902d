"""Spark jobs that turn stored game pages into a daily metrics table and report on it."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few functions that run on executors by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
