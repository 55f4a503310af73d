"""Text corpus preparation for language model training: extract, filter, deduplicate, score, mix and write.

Nothing else in Doseline depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
