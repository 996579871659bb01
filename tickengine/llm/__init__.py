"""Prepare web crawl data for training: extraction, filtering, deduplication, packing and sharding.

Operators take document DataFrames with a bigint ``doc_id`` and a string ``text``. Added columns
replace input columns of the same name, and all other columns pass through unchanged.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
