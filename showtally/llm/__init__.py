"""Operators that prepare text corpora for training language models.

Operators that send text to Python workers set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 2 MB for the session,
unless it is already set. The setting is not restored, because their results are evaluated lazily.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
