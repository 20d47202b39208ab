"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators treat null text as empty, never truncate text, return an empty result for empty
input, and ignore all other columns regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
