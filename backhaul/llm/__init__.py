"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame operator; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value with each task, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
