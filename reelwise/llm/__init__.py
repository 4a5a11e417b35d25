"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get the functions that they run along with the job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
