"""Clinical text datasets, pretraining corpora, classifiers and exact metrics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
