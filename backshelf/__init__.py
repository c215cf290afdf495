"""Find, measure and recommend the rarely rated long tail of a product catalog with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy helpers with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
