"""Operators that turn a raw web and document corpus into language-model training data.

Functions of this package that run inside tasks are sent to the executors by
value, so the package needs to be installed only where the session is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
