"""NumPy kernels that tasks run on a single segment or a batch of segments.

These modules are pickled by value with the UDFs that use them, so executors need NumPy and Arrow but not this package.
The UDFs are marked nondeterministic only to keep Spark from evaluating an expensive one twice for the same row.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
