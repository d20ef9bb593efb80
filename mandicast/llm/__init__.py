"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. ``queries`` applies each operator to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Serialize the helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
