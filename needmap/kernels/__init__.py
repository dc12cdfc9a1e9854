"""Small NumPy helpers that run inside Spark tasks on blocks of bounded size.

They are pickled by value along with their callers, so executors do not need needmap installed.
For this to work, they must not import anything from the rest of needmap.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
