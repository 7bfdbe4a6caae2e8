"""Cluster analysis of large tables on Apache Spark.

Operators take and return DataFrames. Two schemas are used throughout:

* *points* have a unique ``id`` (bigint) and ``features`` (fixed-length array of finite doubles);
* *labelled points* add ``cluster_no`` (int), where ``NOISE`` marks a point that belongs to no cluster.
"""

import sys

from pyspark import cloudpickle

NOISE = -1

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
