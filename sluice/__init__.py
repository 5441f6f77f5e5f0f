"""sluice: keyed event analytics on Spark DataFrames and Structured Streaming.

Operators are plain functions that take and return DataFrames.  Query plans in
``sluice.plans`` read the event tables from a folder and compose the operators.
"""

import sys

from pyspark import cloudpickle

# The few pandas-backed operators ship Python functions to executors.  Pickling
# this package's functions by value means executors need no copy of the
# package installed: the code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
