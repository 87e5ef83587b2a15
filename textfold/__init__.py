"""textfold: a PySpark engine for preparing, auditing and scoring labelled essay passages.

The package is a set of ``DataFrame -> DataFrame`` operators (``textfold.operators``),
column expressions (``textfold.functions``), readers and writers
(``textfold.sources``), whole jobs over a folder of tables (``textfold.plans``) and
Structured Streaming jobs (``textfold.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (pandas UDFs, streaming state
# functions) are shipped by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
