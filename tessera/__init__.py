"""tessera: data, feature and model jobs written on the PySpark DataFrame, SQL and MLlib APIs.

Subpackages:

- ``sources``: readers and writers (Parquet, CSV, JDBC, ``.npy`` files, step artifacts, generators).
- ``functions``: column expressions (keyed uniforms, floored division, score arrays, JSON requests).
- ``operators``: DataFrame-to-DataFrame operators (as-of joins, latest-value tables, reports,
  catalog tables, models, hyperparameter search).
- ``plans``: the jobs themselves, each a function of ``(spark, data_dir)`` over the named tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (Arrow-batched UDFs, mapInPandas steps)
# travel with the tasks by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
