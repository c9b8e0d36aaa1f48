"""staylens: short-term rental analytics as Spark DataFrame jobs.

The package cleans raw listing, calendar and review exports, stages them, and
answers questions about prices, value for money, seasons, host revenue and
review sentiment.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions`` -- Column -> Column helpers (parsing money, flags, text).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``sources``   -- reading and writing tables (Parquet, TSV, JDBC).
* ``plans``     -- named jobs taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.2"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (pandas UDFs, mapInPandas bodies) to
# the Python workers by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
