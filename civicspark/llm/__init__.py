"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, they read only the ``doc_id`` and ``text`` columns. Null text is
treated as an empty string. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
