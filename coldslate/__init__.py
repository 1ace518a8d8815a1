"""Cold-start recommendation pipelines on Spark: datasets, embeddings, rankers and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
