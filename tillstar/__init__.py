"""tillstar: Spark-native sales, customer-lifecycle and salary-ingestion analytics.

The library is a set of plain functions from DataFrames to DataFrames:

* ``tillstar.functions``  column expressions (dates, money, text keys, JSON checks)
* ``tillstar.sources``    declared table schemas, the paged-API data source, storage roots
* ``tillstar.operators``  reusable relational building blocks (ranking, profiling,
                          latest-version merge, baskets, sketches)
* ``tillstar.plans``      the reports and pipelines, one function per result
* ``tillstar.streaming``  Structured Streaming jobs over till uploads and API fetches
* ``tillstar.sinks``      warehouse writers with atomic replacement
* ``tillstar.jobs``       ready-to-run jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
