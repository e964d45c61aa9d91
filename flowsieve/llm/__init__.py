"""Operators that turn a text corpus into training data. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
