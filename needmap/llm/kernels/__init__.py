"""NumPy and Arrow kernels that run inside Spark tasks on blocks of bounded size.

Like ``needmap.kernels``, these modules are pickled by value, so they must not import from other needmap packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
