"""Operators that turn a web corpus into training data for language models.

Nothing else in latebird imports this package. Its task code is pickled by value, so executors
need its third-party dependencies but do not need latebird installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
