"""Operators that prepare a text corpus for training language models.

They read the columns ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy code with each task, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
