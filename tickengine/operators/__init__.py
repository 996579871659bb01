"""DataFrame transformations shared by the batch and streaming jobs."""

import sys

from pyspark import cloudpickle

# Pickle the few numeric helpers that run in tasks by value, so executors need numpy, pandas
# and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
