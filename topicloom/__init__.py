"""Topicloom tags feed entries with topics on Apache Spark and stores the results in a Data Vault."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
