"""Operators that prepare text, vectors and token files for training data.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the tables of a folder.  Nothing else in the package imports this one.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's code with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
