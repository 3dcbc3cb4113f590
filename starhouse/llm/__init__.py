"""Operators for preparing language-model training data: near-duplicates, scans, scores, tokens, packing.

Functions of this package travel to the executors by value, so the workers need pyspark and
the libraries that an operator uses, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
