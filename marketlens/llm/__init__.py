"""Operators for preparing text corpora: tokenizing, extraction, cleaning, scoring and deduplication.

The operators' Python functions are sent along with each job, so executors need
the libraries these use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
