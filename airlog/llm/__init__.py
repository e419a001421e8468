"""Operators for preparing text corpora: filtering, deduplication, tokens and web archives.

Functions that run in Python workers carry their code with them, so the package need
not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
