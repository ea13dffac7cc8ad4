"""rainline: weather, market-price and geography data jobs on Apache Spark.

The package is organised by layer:

* ``rainline.functions``  Column -> Column expressions (compass labels, lenient
  numbers, text cleaning, local time, request planning).
* ``rainline.sources``    readers and parsers that turn raw tables and landed API
  replies into typed DataFrames.
* ``rainline.operators``  DataFrame -> DataFrame building blocks: upserts,
  constraint checks, id numbering, lookups, nearest-point joins, table writers.
* ``rainline.plans``      whole jobs that read a folder of tables and return the
  resulting DataFrame (hourly and daily forecast loads, market-price refresh,
  geography build, data-quality reports).
* ``rainline.streaming``  Structured Streaming versions of the recurring loads.
"""

__version__ = "0.1.0"
