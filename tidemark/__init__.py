"""Event analytics on Spark: windows, rankings, joins, late data, timers and patterns.

Every operator is a function from DataFrames to DataFrames built on Spark SQL
and Structured Streaming; jobs in :mod:`tidemark.plans` and
:mod:`tidemark.streaming` compose them over the shop's event tables.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions and classes that run inside tasks (pandas batch functions, state
# machines) are shipped with the task by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
