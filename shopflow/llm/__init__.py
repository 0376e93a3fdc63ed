"""Preparing text corpora for language-model training.

Tables are read from ``<tables_dir>/<name>.parquet``. Functions that run inside Spark tasks are
sent to the executors by value, so this package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
