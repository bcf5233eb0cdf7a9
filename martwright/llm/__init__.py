"""Operators that prepare training data for language models: search, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. ``plans`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
