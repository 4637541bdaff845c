"""tessera: batch cleaning, profiling, warehousing and reporting jobs on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``tessera.sources``   declared schemas, table readers and file writers
* ``tessera.functions`` column expressions (parsers, calendar keys, rounding)
* ``tessera.operators`` reusable DataFrame operators (ids, profiling, checks,
  binning, imputation, relational helpers)
* ``tessera.plans``     the jobs: bike warehouse, learner pipeline, funnel,
  census, ledgers, game nights, developer survey, crawl domains, clickstream
* ``tessera.streaming`` Structured Streaming versions of the incremental jobs

Every job takes a ``SparkSession`` and the folder that holds the raw tables
(one Parquet file or directory per table) and returns a DataFrame.
"""

__version__ = "0.1.0"
