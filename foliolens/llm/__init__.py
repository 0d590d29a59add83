"""Preparation of text corpora for training: filtering, deduplication, ordering, mixing, encoding and scoring."""

import sys

from pyspark import cloudpickle

# Executors get this package's functions with each job and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
