"""Operators that prepare a text corpus for training language models.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Operators select only the columns they
need, so extra columns never cause name collisions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
