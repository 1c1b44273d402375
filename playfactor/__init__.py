"""Spark jobs that build ratings, factor models and recommendations from hours played."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
