"""NumPy kernels that run inside a single Spark task on a bounded block of rows.

The operators partition rows into blocks, shuffle them and merge the results. Kernels are pickled by
value with the tasks, so executors need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
