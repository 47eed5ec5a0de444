"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to stored tables. Functions that run in Spark's Python workers are shipped
with the job, so executors need only the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
