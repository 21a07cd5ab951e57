"""starloom: data wrangling and dimensional modelling on Apache Spark.

The library ingests a music service's song catalogue and activity logs and a
tweet archive with its image predictions and engagement counts, cleans them,
builds star schemas and lookup-shaped tables, loads them into Parquet or
catalog tables by append, replace or upsert, and checks the results with
data-quality rules, in batch or with Structured Streaming.

Layout:

* ``starloom.functions`` - column expressions (calendar parts, hashing, text).
* ``starloom.operators`` - DataFrame -> DataFrame building blocks: filters,
  joins, merges (first/last write wins), aggregates, quality checks.
* ``starloom.sources`` - readers for CSV, JSON, ZIP and Parquet inputs, and
  writers and catalog-table loads.
* ``starloom.plans`` - the named jobs: staging, dimensions, facts, analytics,
  lookup tables, tweet wrangling and whole star loads.
* ``starloom.streaming`` - incremental versions of the loads.
"""

__version__ = "0.1.0"
