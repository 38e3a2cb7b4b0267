"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only the columns they
specify, so extra columns never collide with their internal ones. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
