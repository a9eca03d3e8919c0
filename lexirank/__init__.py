"""Text indexing and ranked retrieval on Spark.

Functions that run inside Python workers (the stem UDF, grouped-map and
stateful functions) are shipped with their code, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
