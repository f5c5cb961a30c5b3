"""skein: batch and streaming analytics over text lines and delimited records on Spark.

Every job is a lazy DataFrame transformation: tokenizing, counting and ranking words,
parsing whitespace/comma separated records, joining and aggregating them, profiling
file listings, and round-tripping results through text, key/value and SequenceFile
sinks.  Planning, shuffles and scheduling are left to Spark.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (user-code wrappers, the
# Unicode fold, sketch summaries) are shipped by value, so executors do not need the
# package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
