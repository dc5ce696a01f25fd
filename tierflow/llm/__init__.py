"""Operators that turn a corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
