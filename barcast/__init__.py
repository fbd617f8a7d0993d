"""Load, validate, explore and forecast market-wide daily share prices with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so the package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
