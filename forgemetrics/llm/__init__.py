"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these operators with them, so that executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
