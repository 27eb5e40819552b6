"""Fleet inventory and merge-request analytics on Apache Spark.

``sources`` read tables and landed JSON, ``functions`` and ``operators`` hold the reusable column
expressions and DataFrame operators, ``plans`` and ``streaming`` compose them into jobs, and
``sinks`` write the results.
"""

__version__ = "0.1.0"
