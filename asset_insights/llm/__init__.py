"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to whole tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
