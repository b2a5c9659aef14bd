"""Operators that turn raw text, web pages and conversations into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a source directory. No other
part of the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
