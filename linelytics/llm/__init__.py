"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Its functions are pickled by value, so executors only need NumPy, pandas and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
