"""tessera: Spark jobs for a micro-blog feed, a stock-quote service and a small blog site.

The package is a set of functions from DataFrames to DataFrames:

* ``tessera.functions``  column expressions (tokenising, text clean-up, time and price helpers)
* ``tessera.operators``  table-level operators (trending windows, feeds, market series,
  site tables, change batches, Markdown corpus jobs, request logs)
* ``tessera.sources``    declared schemas and readers/writers (Parquet tables, HTTP polling,
  text archives, snapshots, CSV and JSON exports)
* ``tessera.streaming``  Structured Streaming versions of the feed, trending and price jobs
* ``tessera.plans``      end-to-end jobs of the form ``job(spark, root) -> DataFrame`` that read
  the raw tables under ``root`` and run one report
"""

__version__ = "0.1.0"
