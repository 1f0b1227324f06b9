"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value, so
executors need the third-party dependencies but don't need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
