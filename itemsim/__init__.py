"""Item-to-item similarity for product reviews, from raw dumps to neighbour lists, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
