"""Distance-based outlier detection and corpus word statistics on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
