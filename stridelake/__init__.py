"""Spark jobs that process employee sport activities and compute the resulting benefits."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
