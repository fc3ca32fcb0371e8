"""Operators that prepare text and vector corpora for training language models.

Functions of this package travel to the executors by value, so it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
