"""Feature preparation, training and scoring for the outcome models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its NumPy code without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
