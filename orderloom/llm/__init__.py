"""Text corpus preparation for language model training. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
