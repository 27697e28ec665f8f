"""Preparing text and vectors for model training: tokenizing, mixing, filtering,
near-duplicate search, scoring and sharding of document tables.

The package's functions travel to the executors with each job, so it needs to be
installed only where jobs are submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
