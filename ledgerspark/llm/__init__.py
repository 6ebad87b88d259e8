"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames and
a ``run_<name>(spark, tables_dir)`` job that applies it to a whole table.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so those need numpy,
# pandas and pyarrow but no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
