"""Portfolio analytics as Spark DataFrame functions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Executors get the package's functions with each job and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
