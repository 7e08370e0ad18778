"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and encoding.

Code that runs in tasks is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
