"""Training-data operators: deduplication, filtering, scoring, mixing, packing, sharding and exact vector search.

Operators that need per-document code run it in Arrow batches inside Spark tasks. That code is sent to the executors
with the tasks, so they need only the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
