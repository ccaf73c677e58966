"""Prepare rating data, train factor models and evaluate recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

from shelfrank.schema import BOOKS, Roles

__all__ = ["BOOKS", "Roles"]
__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
