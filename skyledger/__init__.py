"""Skyledger: Spark jobs that collect, clean and analyse daily weather observations."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions that run in Python workers by value, so executors need this
# package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
