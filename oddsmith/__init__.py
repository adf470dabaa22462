"""Probabilistic match outcome analytics on Spark, from raw data to filtered value bets."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors need NumPy and PyArrow installed, but not oddsmith.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
