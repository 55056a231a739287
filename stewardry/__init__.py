"""Master data, data quality and data lake jobs for Apache Spark.

``functions`` contains column expressions, ``operators`` table-agnostic DataFrame transformations,
``sources`` readers and table storage, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
