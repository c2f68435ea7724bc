"""Operators that prepare large text corpora for language-model training.

Functions of this package travel to the executors by value, so these need only
the libraries, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
