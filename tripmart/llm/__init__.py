"""Operators that prepare a large text corpus for training language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need NumPy, PyArrow and xxhash installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
