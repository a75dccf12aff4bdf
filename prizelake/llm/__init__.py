"""Operators that turn a document corpus into language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; the
jobs that read a folder of tables and apply them are in :mod:`.jobs`.
"""

import sys

from pyspark import cloudpickle

# Python workers receive these functions by value, so jobs run even where the
# executors cannot import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
