"""Forecast knockout tournaments across multiple basketball leagues with Spark.

``functions`` provides scalar expressions, ``operators`` provides DataFrame transformations,
``models`` trains and persists win-probability models, ``sources`` handles storage I/O, ``plans``
and ``streaming`` combine these into restartable jobs, and ``queries`` runs each of them against a
directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
