"""LLM training data preparation: filtering, deduplication, mixing, tokenization and packaging.

Each operator is a module of DataFrame transformations, and ``jobs`` applies them to a directory of tables.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy, PyArrow, regex and xxhash installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
