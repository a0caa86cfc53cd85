"""Prepare text for language model training: filtering, deduplication, mixing and encoding.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
