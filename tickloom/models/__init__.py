"""Price direction classifiers, trained either as one distributed model over all symbols or per symbol in parallel."""

from pyspark import cloudpickle

import tickloom

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tickloom)
