"""Dataset-agnostic DataFrame transformations."""

import sys

from pyspark import cloudpickle

# A few operators run a small NumPy step inside tasks. Pickling that code by value means
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
