"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, packing and sharding.

Each operator has its own module, and `queries` applies them to a directory of tables. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
