"""tillroll: customer-lifetime-value analytics on Spark.

Purchase lines go in; recency / frequency / monetary features, 60-day spend
labels, boosted-tree forecasts and all-text reports come out.  Every step is a
Spark DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions``  column expressions (date parsing, hashing, text forms, CSV fields)
* ``sources``    readers and writers (tables, CSV, object store, catalog, manifest)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, features, customers)
* ``ml``         MLlib models of spend and purchase, and their evaluation
* ``plans``      whole jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming ingest and incremental training table
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
