"""Operators that prepare text corpora for training language models.

The functions that tasks run travel with the job, so executors need the libraries
that these use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
