"""promptlake: profile, encode and search a prompt library with Apache Spark.

The package is a set of plain functions from Columns to Columns and from
DataFrames to DataFrames (``functions``, ``operators``), readers and writers
(``sources``), end-to-end batch jobs (``plans``) and Structured Streaming jobs
(``streaming``).
"""

from pyspark import cloudpickle as _cloudpickle

import promptlake as _self

# Functions shipped to Python workers (Arrow UDFs, applyInPandas, mapInPandas)
# are pickled with their code, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_self)

__version__ = "0.1.0"
