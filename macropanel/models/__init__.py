"""Statistical models of rates and inflation.

Models that pool all entities use MLlib or aggregations. Per-entity time series models run in NumPy
inside Spark tasks, in batches of entities.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy model code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
