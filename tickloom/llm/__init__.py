"""Text corpus preparation for language model training: filtering, deduplication, scanning, formatting and mixing.

Unless documented otherwise, each operator preserves all input rows and columns, overwrites input columns that have the
same name as an output column, treats null text as empty, and returns no rows for an empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
