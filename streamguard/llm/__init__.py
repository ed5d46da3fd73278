"""Operators that turn a raw text corpus into training data for language models.

See `corpus.py` for the shared rules on nulls, duplicate ids and other edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
