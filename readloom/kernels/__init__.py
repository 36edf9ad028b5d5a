"""Small numpy helpers that run inside tasks, for per-base work that would otherwise need one row per base.

They are pickled by value, so only numpy and pyarrow have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
