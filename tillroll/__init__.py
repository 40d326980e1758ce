"""tillroll: retail sales analytics on Spark.

Batch reports over a typed sales table, a tolerant ingest of raw CSV sales lines
with a status for every line, sliding-window leaderboards over a live feed of
sales lines (static and Structured Streaming), validation checks, approximate
counts and a repeatable synthetic sales generator. Everything is expressed with
DataFrames, Spark SQL functions and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
