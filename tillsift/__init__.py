"""tillsift: clean, audit and report on dirty point-of-sale tables with Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``tillsift.functions``  column expressions (sentinels, numbers, dates, CSV fields)
* ``tillsift.operators``  table operations (cleaning, dedup, repair, profiling, reports)
* ``tillsift.sources``    reading tables, parsing delivered CSV lines, writing and publishing
* ``tillsift.plans``      whole jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``tillsift.streaming``  Structured Streaming ingest of deliveries
"""

__version__ = "0.1.0"
