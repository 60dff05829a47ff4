"""Spark-native analytics for an online shop's click logs.

The package turns raw collector logs, request bodies, page interactions and
catalogue feeds into typed DataFrames, totals purchases per hour, product and
category, keeps those totals current with Structured Streaming, and answers
date-range sales questions from partitioned report stores.

Layout:

* ``functions``  column expressions (parsing, formatting, classification)
* ``sources``    readers that turn stored tables and folders into typed rows
* ``operators``  DataFrame -> DataFrame transformations (parse, total, roll up)
* ``plans``      batch jobs that write stores, and the named queries
* ``streaming``  Structured Streaming jobs that keep stores current
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
