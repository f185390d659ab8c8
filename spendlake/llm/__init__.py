"""Turn a raw text corpus into training data: score, deduplicate, decontaminate, search and pack it.

Spark handles partitioning and shuffling; within a task, NumPy and Arrow process one bounded-size batch at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
