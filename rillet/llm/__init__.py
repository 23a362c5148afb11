"""Corpus preparation for language-model training: scoring, deduplication, mixing, tokens, search.

Functions of this subpackage that run inside Spark tasks travel with the job, so that workers do
not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
