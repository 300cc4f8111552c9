"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own interface and a job function of
``(spark, tables_dir)`` that applies it to a whole table. Nothing outside this
subpackage imports it.

Functions that run in Python workers are sent to them by value, so executors
need the Python packages used here but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
