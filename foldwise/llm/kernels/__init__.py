"""The Python that runs inside tasks. It travels with the tasks, so executors need no install."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
